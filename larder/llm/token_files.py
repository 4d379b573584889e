"""Binary files of token ids, for trainers that read them by position.

A file holds blocks of :data:`BLOCK` ids as patched frames of reference: the
block's least id is subtracted, the differences are packed at a width that most
of them fit, and the high bits of the others stand in an exception list::

    "LTOK0001" | blocks | index | length of the index (uint64)
    block: count, least id, width, exceptions (4 x uint32)
           | packed differences | exception places (uint16) | exception high bits (uint32)
    index: Arrow stream of the documents (key, number of ids), whose schema
           metadata has the byte at which each block starts

All numbers are little-endian.  Files follow each other in the order of the
documents' keys; a manifest table names them.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.chunks import ChunkTable
from larder.session import saved, work_folder

MAGIC = b"LTOK0001"
BLOCK = 4096
#: Share of a block's ids that the packed width has to hold.
FITTING = 0.95


# ---------------------------------------------------------------- blocks

def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value; 64 values make ``width`` 64-bit words."""
    rows = np.zeros((-(-len(values) // 64), 64), np.uint64)
    rows.ravel()[:len(values)] = values & np.uint64((1 << width) - 1)
    out = np.zeros((len(rows), width), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()


def _unpack(data: np.ndarray, count: int, width: int) -> np.ndarray:
    packed = data.reshape(-1, width) if width else np.zeros((-(-count // 64), 0), np.uint64)
    out = np.zeros((len(packed), 64), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[:, i] = packed[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, i] |= packed[:, word + 1] << np.uint64(64 - shift)
    return out.ravel()[:count] & np.uint64((1 << width) - 1)


def write_block(ids: np.ndarray) -> bytes:
    """At most :data:`BLOCK` unsigned 32-bit ids as one patched block."""
    least = ids.min() if len(ids) else np.uint32(0)
    over = (ids - least).astype(np.uint64)
    width = int(np.partition(over, k := int(FITTING * (len(ids) - 1)))[k]).bit_length() if len(ids) else 0
    high = over >> np.uint64(width)
    places = np.flatnonzero(high)
    return b"".join([np.array([len(ids), least, width, len(places)], "<u4").tobytes(), _pack(over, width),
                     places.astype("<u2").tobytes(), high[places].astype("<u4").tobytes()])


def read_block(data: memoryview, at: int) -> np.ndarray:
    count, least, width, exceptions = (int(x) for x in np.frombuffer(data, "<u4", 4, at))
    at += 16
    words = -(-count // 64) * width
    over = _unpack(np.frombuffer(data, "<u8", words, at), count, width)
    at += 8 * words
    places = np.frombuffer(data, "<u2", exceptions, at)
    over[places] |= np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions).astype(np.uint64) << np.uint64(width)
    return (over + np.uint64(least)).astype(np.uint32)


# ---------------------------------------------------------------- files

class TokenFileWriter:
    """Writes documents' ids to one file as they come; holds less than a block of them."""

    def __init__(self, stream):
        self.stream, self.at, self.starts = stream, len(MAGIC), []
        self.rest, self.keys, self.counts = np.zeros(0, np.uint32), [], []
        stream.write(MAGIC)

    def _write(self, ids: np.ndarray) -> None:
        block = write_block(ids)
        self.starts.append(self.at)
        self.at += len(block)
        self.stream.write(block)

    def add(self, keys: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        ids = np.concatenate([self.rest, ids.astype(np.uint32)])
        full = len(ids) - len(ids) % BLOCK
        for first in range(0, full, BLOCK):
            self._write(ids[first:first + BLOCK])
        self.rest = ids[full:].copy()

    def close(self) -> tuple[int, int]:
        """(documents, ids) of the file."""
        if len(self.rest):
            self._write(self.rest)
        counts = np.concatenate(self.counts)
        index = pa.table({"key": pa.chunked_array(self.keys), "n": counts}).replace_schema_metadata({"blocks": json.dumps(self.starts)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as out:
            out.write_table(index)
        tail = sink.getvalue().to_pybytes()
        self.stream.write(tail + np.array([len(tail)], "<u8").tobytes())
        return len(counts), int(counts.sum())


def read_file(data: bytes) -> tuple[pa.Array, np.ndarray, list[int], memoryview]:
    """(document keys, ids of each document, block starts, the file's bytes)."""
    view = memoryview(data)
    if bytes(view[:len(MAGIC)]) != MAGIC:
        raise ValueError("not a token file")
    size = int(np.frombuffer(view, "<u8", 1, len(view) - 8)[0])
    index = pa.ipc.open_stream(view[len(view) - 8 - size:len(view) - 8]).read_all()
    return index["key"].combine_chunks(), index["n"].to_numpy(), json.loads(index.schema.metadata[b"blocks"]), view


# ---------------------------------------------------------------- tokenizer

_BEFORE_WORDS = re.compile(r"(?= [^\s\u180e])")
_WIDE_SPACE = re.compile(r" [\s\u180e]")
#: So many words are given to the tokenizer as one text.
JOINED = 256


def _split(text: str) -> list[str]:
    """Cut before every space that a visible character follows; the tokenizer's own words never cross there."""
    if "\0" in text or _WIDE_SPACE.search(text):
        return _BEFORE_WORDS.split(text)
    return text.replace(" ", "\0 ").split("\0") if text else []


@lru_cache(maxsize=2)
def _table(tokenizer: str) -> ChunkTable:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    # the library takes the strings of added tokens out of a text before it looks for words
    added = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]

    spec = json.loads(tokenizer)
    byte_level = (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not spec.get("normalizer") \
        and not spec["pre_tokenizer"].get("add_prefix_space")
    has_added = lambda text: any(a in text for a in added)
    vocabulary = library.get_vocab()
    n_bytes = np.zeros(1 + max(vocabulary.values(), default=0), np.int64)  # a character of a byte-level token is one byte
    n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(chunks: list[str]) -> list[list[int]]:
        if byte_level and not has_added("".join(chunks)):
            # one call for many chunks costs less; each one's ids are found by its length
            starts = [0, *(i for i, chunk in enumerate(chunks) if i and (i % JOINED == 0 or not _BEFORE_WORDS.match(chunk))), len(chunks)]
            joined = library.encode_batch_fast(["".join(chunks[a:b]) for a, b in zip(starts, starts[1:])], add_special_tokens=False)
            ids = [i for e in joined for i in e.ids]
            places = np.concatenate([[0], np.cumsum(n_bytes[ids])])
            ends = np.cumsum([0, *(len(chunk.encode()) for chunk in chunks)])
            cuts = np.searchsorted(places, ends)
            if places[-1] == ends[-1] and np.array_equal(places[cuts], ends):
                return [ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        return [e.ids for e in library.encode_batch_fast(chunks, add_special_tokens=False)]

    whole = lambda text: [text] if text else []
    return ChunkTable(lambda text: _split(text) if byte_level and not has_added(text) else whole(text), encode)


# ---------------------------------------------------------------- Spark jobs

def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text", key: str = "doc_id",
                      folder: str | None = None) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and write files in the order of ``key``.

    Returns the manifest: file path, documents, ids, and ``start``, the number
    of ids in all files before.  A null text has only its end id; rows with a
    null key come first.  A file gets its name from the attempt that wrote it
    and counts only once the manifest names it, so a task may run again.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def write(batches):
        writer = None
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            first = 0
            while first < batch.num_rows:
                # about a megabyte at a time, and one long text by itself
                last = 1 + int(np.searchsorted(ends, (ends[first - 1] if first else 0) + (1 << 20)))
                texts = [t or "" for t in batch.column(1).slice(first, last - first).to_pylist()]
                last = first + len(texts)
                if writer is None:
                    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
                    store.create_dir(root)
                    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
                    stream = store.open_output_stream(posixpath.join(root, name))
                    writer = TokenFileWriter(stream)
                ids, starts = _table(tokenizer.value).encode(texts)
                ended = np.insert(ids, starts[1:], end_id)
                writer.add(batch.column(0).slice(first, last - first), ended, np.diff(starts) + 1)
                first = last
        if writer is not None:
            n_docs, n_ids = writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "docs": [n_docs], "ids": [n_ids]})

    ordered = docs.select(F.col(key), F.col(text)).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), F.col(key), F.xxhash64(text)).sortWithinPartitions(key, F.xxhash64(text))
    manifest = saved(ordered.mapInArrow(write, "part bigint, path string, docs bigint, ids bigint"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, key_type: str = "bigint") -> DataFrame:
    """(doc_id, start, ids) of every document in the files; ``start`` counts the ids of all documents before it."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, where = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                with store.open_input_stream(where) as stream:
                    keys, counts, blocks, view = read_file(stream.read())
                ends = np.concatenate([[0], np.cumsum(counts)])
                first = 0
                while first < len(keys):
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 20), "right")) - 1)
                    a, b = int(ends[first]), int(ends[last])
                    ids = np.concatenate([read_block(view, at) for at in blocks[a // BLOCK:-(-b // BLOCK)]] or [np.zeros(0, np.uint32)])
                    ids = ids[a % BLOCK:a % BLOCK + b - a].view(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends[first:last + 1] - a, pa.int32()), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([keys.slice(first, last - first), pa.array(ends[first:last] + start), lists],
                                                     names=["doc_id", "start", "ids"])
                    first = last

    files = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "start").repartition(files).mapInArrow(read, f"doc_id {key_type}, start bigint, ids array<int>")
