"""Rows and files that each feed loads per hour, final once late rows are no longer expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.streaming.common import load_watermark


def hourly_loads(bronze: DataFrame) -> DataFrame:
    """(loaded_from, loaded_until, rows, without_folder_date) per hour of load time."""
    hour = F.window("LoadTimestamp", "1 hour")
    counts = bronze.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("ProcessingDate").isNull()).alias("without_folder_date"))
    return counts.select(F.col("hour.start").alias("loaded_from"), F.col("hour.end").alias("loaded_until"), "rows", "without_folder_date")


def run_hourly_loads(spark: SparkSession, bronze: DataFrame, path: str, checkpoint: str, delay: str = "1 hour") -> dict:
    """Append the hours that ended ``delay`` before the latest load, then stop; returns the last progress report.

    Spark keeps one state row for each open hour and drops it once the hour is
    written.  Rows that come later than that no longer count.
    """
    query = hourly_loads(load_watermark(bronze, delay)).writeStream.outputMode("append").format("parquet").option(
        "path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress
