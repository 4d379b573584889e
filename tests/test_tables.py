from pyspark.sql import functions as F

from larder.sources.tables import append_partitioned, clustered_write, replace_partitions


def test_append_then_replace_only_present_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    df = spark.createDataFrame([("2025-01-01", 1), ("2025-01-02", 2)], "day string, v int")
    append_partitioned(df, path, ["day"])
    append_partitioned(df.where("day = '2025-01-01'"), path, ["day"])
    assert spark.read.parquet(path).count() == 3
    replace_partitions(spark.createDataFrame([("2025-01-01", 9)], "day string, v int"), path, ["day"])
    assert sorted((str(r.day), r.v) for r in spark.read.parquet(path).collect()) == [("2025-01-01", 9), ("2025-01-02", 2)]


def test_clustered_write_gives_files_disjoint_key_ranges(spark, scratch_dir):
    path = f"{scratch_dir}/c"
    rows = [(f"P{p:03d}", f"S{s}") for p in range(40) for s in range(4)]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # would join ranges as small as these
    spark.conf.set(merge, "false")
    try:
        clustered_write(spark.createDataFrame(rows, "ProductID string, StoreID string"), path, ["ProductID", "StoreID"])
    finally:
        spark.conf.unset(merge)
    per_file = (spark.read.parquet(path).withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.min("ProductID").alias("lo"), F.max("ProductID").alias("hi")).orderBy("lo").collect())
    assert len(per_file) == 4
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
