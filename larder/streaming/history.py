"""Incremental type-2 history: keep a dimension current as change batches arrive.

Each micro-batch is appended to a change log.  The history of every key that the
batch touches is built anew from that key's full log with
:func:`larder.operators.scd2.scd2_history` and stored in the batch's own partition;
a small table says which batch holds each key's history.  So late changes (dated
before stored versions), out-of-order arrival and replays need no special case,
and files with other keys' histories are never rewritten.

The log is bucketed by a hash of the key, so a batch reads only the buckets it
touches.  :func:`publish_history` writes the current state as one table for readers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.frames import require_columns
from larder.plans import master
from larder.sources import snapshots
from larder.streaming.common import key_bucket, read_back, run_available, write_batch

DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class HistorySpec:
    name: str
    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


PRODUCT_HISTORY = HistorySpec("product_history", ("ProductID",), master.product_history)
PRICE_HISTORY = HistorySpec("selling_price_history", ("ProductID", "StoreID"), master.selling_price_history)
COST_HISTORY = HistorySpec("supplier_cost_history", ("ProductID",), master.supplier_cost_history)


def history_path(root: str) -> str:
    return f"{root.rstrip('/')}/history"


def _keys_path(root: str) -> str:
    return f"{root.rstrip('/')}/history_keys"


def process_changes(spark: SparkSession, spec: HistorySpec, root: str, batch: DataFrame, batch_id: int,
                    buckets: int) -> None:
    """Append one batch of changes and store the new history of the keys it touched."""
    keys = list(spec.keys)
    log_path = f"{root.rstrip('/')}/change_log"
    log = batch.withColumn("bucket", key_bucket(keys, buckets))
    write_batch(log, log_path, batch_id, ["bucket"])
    # At most ``buckets`` small integers reach the driver.
    touched_buckets = [r["bucket"] for r in log.select("bucket").distinct().collect()]
    touched = require_columns(batch.select(*keys).distinct(), keys)
    changes = read_back(spark, log_path, log.schema).where(F.col("bucket").isin(touched_buckets)).drop("bucket")
    write_batch(spec.build(changes.join(touched, keys, "left_semi")), history_path(root), batch_id)
    # From here on the batch's versions count; a stop before leaves the earlier ones in force.
    write_batch(touched, _keys_path(root), batch_id)


def run_history(spark: SparkSession, spec: HistorySpec, stream: DataFrame, root: str, checkpoint: str,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply every change batch that arrived since the last run, then stop."""
    run_available(stream, lambda b, i: process_changes(spark, spec, root, b, i, buckets), checkpoint,
                  name=spec.name)


def read_history(spark: SparkSession, spec: HistorySpec, root: str, schema: T.StructType) -> DataFrame:
    """The history of every key as of the last batch that touched it."""
    keys = list(spec.keys)
    key_schema = T.StructType([schema[k] for k in keys])
    latest = read_back(spark, _keys_path(root), key_schema, with_batch=True).groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    stored = read_back(spark, history_path(root), schema, with_batch=True)
    return stored.join(latest, [*keys, "batch_id"], "left_semi").select(*schema.fieldNames())


def publish_history(history: DataFrame, path: str) -> int:
    """Replace the published history table in one step; readers use :func:`larder.sources.snapshots.current`."""
    return snapshots.publish(history, path)
