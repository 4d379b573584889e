"""Corpus jobs: each applies one operator to the tables of a folder and returns its full result."""

from __future__ import annotations

import os
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, language_model, licences, lines, pieces, quality, shards, similar, sketches, token_files, toxicity
from larder.sources.tables import read_table


def _remainder(n: int) -> Column:
    """crc32 of the document's id as text, modulo ``n``: a fixed split of the documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def test_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words lie in a passage of a benchmark item, and in which items."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontaminate.with_overlap(docs.select("doc_id", "text"), items, into="overlap")
    hits, names = decontaminate.hit_words(F.col("overlap")), F.col("overlap")["items"]
    return found.select(
        "doc_id", F.col("overlap")["n_words"].alias("n_words"), hits.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def piece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document: the number of its pieces, and digests of their ids and of the text decoded from them."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    encoded = pieces.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    ids = F.col("piece_ids")
    return pieces.decode_documents(encoded, model).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(pieces.ids_text(ids).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: text measures, the quality rules it breaks, and whether it is kept."""
    base = F.arrays_overlap("broken_rules", F.array(*map(F.lit, quality.BASE_RULES)))
    return quality.judged(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.size("broken_rules") == 0).alias("kept"), "broken_rules")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: a toxicity score learned from the labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    scorer = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, scorer, into="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document, read back from the token files written for all: its place, length and checksum."""
    tokenizer = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, end_id=2)

    def checksums(lists: pa.Array) -> pa.Array:
        ids, ends = memoryview(lists.values.to_numpy().astype("<u4")).cast("B"), lists.offsets.to_pylist()
        return pa.array([crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return token_files.read_token_files(manifest).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), F.arrow_udf(checksums, "bigint")("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, read back from the written shards: the shard it lies in and its text's bytes."""
    _, folder = shards.write_shards(read_table(spark, tables_dir, "documents"))
    return spark.read.parquet(folder).select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its number of distinct 5-word shingles and the group of near copies it belongs to."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"))


def sketched_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its number of distinct 4-word shingles, its group of near copies, and whether it is the one to keep."""
    return sketches.near_duplicate_groups(read_table(spark, tables_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its log-probability under a model of six sevenths of the ids, and by word counts alone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (_remainder(7) == 2).alias("held"))
    return language_model.scored(docs, "held")


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, elsewhere."""
    return lines.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the licence that its text is, and the licences that its lines name."""
    return licences.with_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
