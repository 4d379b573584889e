"""Streaming views of the till feed: hourly store sales and first-arrival de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import parse_strict_timestamp_utc
from larder.operators.frames import keep_least
from larder.plans import sales
from larder.sources.tables import replace_table
from larder.streaming.common import key_bucket, read_back, run_available, write_batch

RAW_COLUMNS = sales.RAW_COLUMNS


def hourly_sales(silver: DataFrame) -> DataFrame:
    """Lines, units and revenue per store and one-hour window of sale time (aligned to the hour)."""
    timed = silver.select("StoreID", "Quantity", "TotalAmount",
                          parse_strict_timestamp_utc(F.col("TransactionDateTime")).alias("sale_time"))
    agg = timed.groupBy("StoreID", F.window("sale_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("Quantity").cast("long").alias("units"),
        F.sum("TotalAmount").cast("long").alias("revenue"),
    )
    return agg.select("StoreID", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "lines", "units", "revenue")


def run_hourly_sales(spark: SparkSession, raw_stream: DataFrame, products: DataFrame, table: str,
                     checkpoint: str) -> None:
    """Keep the hourly table current from arriving till files.

    The aggregate state lives in the stream checkpoint, so a restart continues
    the same totals.  No watermark is set: a late file, however late, updates
    the hours it falls in.  The state holds one row per store and hour.
    """
    silver = sales.silver(sales.bronze(raw_stream), products)
    hourly = hourly_sales(silver)
    query = (
        hourly.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: replace_table(df, table))
        .option("checkpointLocation", checkpoint)
        .queryName("hourly_store_sales")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"hourly sales run failed: {query.exception()}")


# Order that decides which copy of a transaction is its first arrival.
FIRST_ARRIVAL_ORDER = ["file_arrived_at", "source_file", *RAW_COLUMNS[1:]]


def _arrival_key():
    return F.struct(*[F.col(c) for c in FIRST_ARRIVAL_ORDER])


def dedup_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, buckets: int) -> None:
    """Keep, per transaction ID, the batch's first arrival unless an earlier one is already stored.

    The stored rows are the seen-ID state; they are bucketed by ID so a batch
    reads only the buckets it touches.  Rows with a NULL ID all pass.
    """
    cols = RAW_COLUMNS + ["source_file", "file_arrived_at"]
    keyed = batch.where(F.col("TransactionID").isNotNull()).select(*cols)
    best = keep_least(keyed, ["TransactionID"], FIRST_ARRIVAL_ORDER).withColumn(
        "bucket", key_bucket(["TransactionID"], buckets))
    # At most ``buckets`` small integers reach the driver.
    touched = [r["bucket"] for r in best.select("bucket").distinct().collect()]
    schema = T.StructType(list(batch.select(*cols).schema.fields) + [T.StructField("bucket", T.IntegerType())])
    stored = read_back(spark, f"{root}/kept", schema).where(F.col("bucket").isin(touched))
    seen = stored.groupBy("TransactionID").agg(F.min(_arrival_key()).alias("_seen"))
    fresh = best.join(seen, "TransactionID", "left").where(
        F.col("_seen").isNull() | (_arrival_key() < F.col("_seen"))).drop("_seen")
    nulls = batch.where(F.col("TransactionID").isNull()).withColumn("bucket", F.lit(-1))
    write_batch(fresh.select(*cols, "bucket").unionByName(nulls.select(*cols, "bucket")), f"{root}/kept",
                batch_id, ["bucket"])


def run_dedup(spark: SparkSession, raw_stream: DataFrame, root: str, checkpoint: str, buckets: int = 64) -> None:
    run_available(raw_stream, lambda b, i: dedup_batch(spark, root, b, i, buckets), checkpoint,
                  name="sales_dedup")


def read_deduplicated(spark: SparkSession, root: str, raw_schema: T.StructType) -> DataFrame:
    """Each transaction's first arrival, plus every row without an ID.

    A later batch can only store a copy that beats the stored one (equal
    arrival time, smaller file name), so the best stored copy per ID is kept.
    """
    cols = RAW_COLUMNS + ["source_file", "file_arrived_at"]
    schema = T.StructType([raw_schema[c] for c in cols] + [T.StructField("bucket", T.IntegerType())])
    kept = read_back(spark, f"{root}/kept", schema)
    with_id = keep_least(kept.where(F.col("TransactionID").isNotNull()).select(*cols), ["TransactionID"],
                         FIRST_ARRIVAL_ORDER)
    return with_id.unionByName(kept.where(F.col("TransactionID").isNull()).select(*cols))
