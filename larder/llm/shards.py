"""Shards of bounded size by extendible hashing.

The leading bits of a document's hash index a directory.  All documents start
in one bucket; a bucket above the byte limit splits on the next bit, and only
such buckets do, until every one fits.  Cells of the directory that share a
bucket point to the same shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import saved, work_folder

#: Most text bytes in a shard, but for a single longer document.
SHARD_BYTES = 64 << 20
#: Bits by which the directory grows at a time.
STEP = 8
MAX_BITS = 56


def _prefix(hashed: Column, bits: int | Column) -> Column:
    """The leading ``bits`` bits of a hash, of which the first 56 are used."""
    rest = F.lit(MAX_BITS) - bits
    return F.call_function("shiftrightunsigned", F.shiftrightunsigned(hashed, 8), rest.cast("int"))


def directory(hashes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(bits, prefix, bytes, docs) of every shard for rows of (hash, size).

    Rows are summed by the next few bits before anything is compared, and only
    the rows of buckets that are still too large are counted again.
    """
    spark = hashes.sparkSession
    done, open_rows, depth = None, hashes, 0
    while True:
        deeper = min(depth + STEP, MAX_BITS)
        cells = saved(open_rows.groupBy(_prefix(F.col("hash"), deeper).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("docs")), "cells")
        levels = F.sequence(F.lit(depth), F.lit(deeper))
        sums = cells.select(F.explode(levels).alias("bits"), "cell", "bytes", "docs").groupBy(
            "bits", F.expr(f"shiftright(cell, {deeper} - bits)").alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"))
        fits = (F.col("bytes") <= limit) | (F.col("docs") == 1) | (F.col("bits") == MAX_BITS)
        sums = saved(sums.withColumn("fits", fits), "sums")
        split = sums.where(~F.col("fits")).select((F.col("bits") + 1).alias("bits"), F.explode(
            F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        if depth == 0:
            split = split.unionByName(spark.range(1).select(F.lit(0).alias("bits"), F.col("id").alias("prefix")))
            leaves = sums.where("fits").join(split, ["bits", "prefix"], "left_semi")
        else:
            leaves = sums.where("fits").join(split, ["bits", "prefix"], "left_semi").where(F.col("bits") > depth)
        leaves = leaves.select("bits", "prefix", "bytes", "docs")
        done = leaves if done is None else done.unionByName(leaves)
        too_large = sums.where(~F.col("fits") & (F.col("bits") == deeper)).select(F.col("prefix").alias("cell"))
        if deeper == MAX_BITS or too_large.isEmpty():
            return done
        open_rows = open_rows.withColumn("cell", _prefix(F.col("hash"), deeper)).join(too_large, "cell", "left_semi").drop("cell")
        depth = deeper


def _dealt(copies: DataFrame, size: Column, limit: int, row: str) -> DataFrame:
    """Copies that share every bit of their hash, dealt in order over as many shards as their bytes need.

    The copies are counted in the runs of row numbers that single tasks gave out,
    so that no task ever orders a whole group.
    """
    run, at = f"{row}_run", f"{row}_at"
    copies = saved(copies.withColumn(run, F.shiftright(row, 33)), "copies")
    runs = copies.groupBy("shard", run).agg(F.count(F.lit(1)).alias("n"), F.max(size).alias("most"))
    group = Window.partitionBy("shard")
    earlier = F.sum("n").over(group.orderBy(run)) - F.col("n")
    places = runs.select("shard", run, F.struct(
        earlier.alias("earlier"), F.greatest(F.lit(1), F.floor(limit / F.max("most").over(group))).alias("room")).alias(at))
    number = F.col(at)["earlier"] + F.row_number().over(Window.partitionBy("shard", run).orderBy(row)) - 1
    part = F.floor(number / F.col(at)["room"]).cast("string")
    return copies.join(places, ["shard", run]).withColumn("shard", F.concat("shard", F.lit("-"), part)).drop(run, at)


def write_shards(docs: DataFrame, text: str = "text", key: str = "doc_id", limit: int = SHARD_BYTES,
                 folder: str | None = None) -> tuple[DataFrame, str]:
    """Write documents as Parquet, one folder a shard, and return the directory and the path.

    A shard is named by its hash prefix in bits, in the column ``shard``; a column
    of that name is replaced.  Documents that agree in key and text share every
    bit; where such copies alone exceed the limit, they are dealt over as many
    shards as their bytes need.  A null text has no bytes, and an empty table no
    shards.
    """
    folder = folder or work_folder(docs.sparkSession, "shards")
    hashed = F.xxhash64(F.col(key), F.col(text))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    shards = saved(directory(docs.select(hashed.alias("hash"), size.alias("size")), limit), "directory").withColumn(
        "shard", F.concat(F.lit("b"), F.expr("right(lpad(bin(prefix), 64, '0'), bits)")))
    # all shards have at least this many bits, so a row meets only the few that begin like its own hash
    shared = shards.agg(F.min("bits")).first()[0] or 0
    mark = "_"
    while any(c.startswith(mark) for c in docs.columns):
        mark += "_"
    row, bits, prefix, cell, crowded = (f"{mark}{c}" for c in ("row", "bits", "prefix", "cell", "crowded"))
    places = shards.select(
        "shard", F.col("bits").alias(bits), F.col("prefix").alias(prefix), F.expr(f"shiftright(prefix, bits - {shared})").alias(cell),
        ((F.col("bytes") > limit) & (F.col("docs") > 1)).alias(crowded))
    hashes = hashed.alias(f"{mark}hash")
    rows = docs.select("*", hashes, F.monotonically_increasing_id().alias(row)).drop("shard").withColumn(
        cell, _prefix(F.col(f"{mark}hash"), shared)).join(places, cell).where(_prefix(F.col(f"{mark}hash"), F.col(bits)) == F.col(prefix)).drop(
        f"{mark}hash", cell, bits, prefix)
    if not places.where(crowded).isEmpty():
        rows = rows.where(~F.col(crowded)).unionByName(_dealt(rows.where(crowded), size, limit, row))
    rows.drop(row, crowded).repartition("shard").write.partitionBy("shard").parquet(folder)
    return shards, folder
