"""Clustered layout of feed tables for fast key lookups.

A table written by :func:`larder.sources.tables.clustered_write` keeps a narrow
range of (ProductID, StoreID) in each file, so Parquet min/max statistics let a
lookup of one product and store skip nearly every file and row group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_KEYS = ["ProductID", "StoreID"]


def layout_report(feed: str, table: DataFrame, keys: list[str] = CLUSTER_KEYS) -> DataFrame:
    """Per file of a stored table: row count and the key range it covers."""
    return table.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min(F.struct(*keys)).alias("_lo"), F.max(F.struct(*keys)).alias("_hi"),
        F.count_distinct(keys[0]).cast("long").alias("products"),
    ).select(F.lit(feed).alias("feed"), "file", "rows", "products",
             *[F.col(f"_lo.{k}").alias(f"min_{k}") for k in keys],
             *[F.col(f"_hi.{k}").alias(f"max_{k}") for k in keys])
