"""SentencePiece encoding through a table of distinct words, and decoding.

The pieces of a model that marks white space at the front of words never cross
from one marked word into the next, so every distinct marked word is segmented
once (see :mod:`larder.llm.chunks`).  A model for which that does not hold
encodes whole texts with the library.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.chunks import ChunkTable

MARK = "▁"
_MARKED_WORDS = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")


def _split(text: str) -> list[str]:
    """Marked words without their first mark, which the library puts before any text."""
    if "  " not in text and MARK not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    chunks = _MARKED_WORDS.findall(text)
    return chunks[:1] + [c[1:] for c in chunks[1:]]


@lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def splits_at_marks(model: bytes) -> bool:
    """Whether the model's pieces and its clean-up of texts both stop at white space marks."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    return (rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
            and not rules.precompiled_charsmap and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any(MARK in p.piece.lstrip(MARK) or p.type == p.USER_DEFINED for p in proto.pieces))


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    processor = _processor(model)

    def encode(chunks: list[str]) -> list[list[int]]:
        ids = processor.encode(chunks, num_threads=1)
        if "" in chunks:  # a mark without a word
            ids[chunks.index("")] = processor.encode("a ", num_threads=1)[len(processor.encode("a", num_threads=1)):]
        return ids

    if splits_at_marks(model):
        return ChunkTable(_split, encode)
    return ChunkTable(lambda text: [text] if text else [], lambda texts: processor.encode(texts, num_threads=1), 1 << 10)


def encoder(df: DataFrame, model_file: str):
    """A column function text -> array of piece ids; a null or empty text has none."""
    with open(model_file, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())
    return F.arrow_udf(lambda texts: _table(model.value).encode_column(texts), "array<int>")


def decoder(df: DataFrame, model_file: str):
    """A column function array of piece ids -> the library's decoding."""
    with open(model_file, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())

    def decode(ids: pa.Array) -> pa.Array:
        texts = []
        flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        for first in range(0, len(ids), 64):
            cut = ends[first:first + 65].tolist()
            some = flat[cut[0]:cut[-1]].tolist()
            texts += _processor(model.value).decode([some[a - cut[0]:b - cut[0]] for a, b in zip(cut, cut[1:])], num_threads=1)
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """Documents with the piece ids of their whole texts in ``into``, which replaces a column of that name."""
    return docs.withColumn(into, encoder(docs, model_file)(F.col(text)))


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Documents with the text that their piece ids stand for in ``into``; no ids give ''."""
    return encoded.withColumn(into, decoder(encoded, model_file)(F.col(ids)))


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))
