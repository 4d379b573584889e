from pyspark.sql import functions as F

from larder.llm import shards


def test_every_row_in_a_shard_that_fits(spark):
    rows = [(i, "x" * (i % 90), "s") for i in range(3000)] + [(1, "y" * 5000, "s"), (None, None, None), (2, "", "s")]
    rows += [(7, "z" * 100, "s")] * 60
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found, folder = shards.write_shards(docs, limit=2000)
    sizes = spark.read.parquet(folder).groupBy("shard").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in sizes) == len(rows)
    assert all(r.bytes <= 2000 or r.n == 1 for r in sizes)
    leaves = {(r.bits, r.prefix): r.bytes for r in found.collect()}
    parents: dict = {}
    for (bits, prefix), size in leaves.items():
        for up in range(1, bits + 1):
            parents[bits - up, prefix >> up] = parents.get((bits - up, prefix >> up), 0) + size
    assert not set(parents) & set(leaves) and min(parents.values()) > 2000  # only oversized buckets were split


def test_copies_fill_shards_up_to_the_limit(spark):
    copies = [(5, "z" * 800, i) for i in range(40)] + [(6, "y" * 1500, 40 + i) for i in range(3)]
    docs = spark.createDataFrame(copies + [(i, "x" * 90, 100 + i) for i in range(200)], "doc_id long, text string, parts int").repartition(6)
    _, folder = shards.write_shards(docs, limit=2000)
    rows = spark.read.parquet(folder)
    assert sorted(r.parts for r in rows.select("parts").collect()) == sorted([*range(43), *range(100, 300)])
    sizes = {r.shard: r.bytes for r in rows.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    assert max(sizes.values()) <= 2000
    assert list(sizes.values()).count(1600) >= 20  # two copies of 800 bytes in each


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    found, folder = shards.write_shards(docs)
    assert [(r.bits, r.docs) for r in found.collect()] == [(0, 2)] and spark.read.parquet(folder).count() == 2
    assert shards.write_shards(docs.limit(0))[0].count() == 0
