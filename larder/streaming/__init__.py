"""Incremental runners on Structured Streaming.

Every runner reads new input with a file stream, handles each micro-batch in
``foreachBatch`` and writes only idempotent results: appends go to a
``batch_id`` partition that a replayed batch overwrites, and derived tables
are rebuilt for the partitions the batch touched.  Progress lives in the
stream checkpoint, so a stopped run resumes after its last committed batch.
"""
