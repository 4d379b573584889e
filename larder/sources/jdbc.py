"""Relational tables over JDBC: safety limits, high-water marks and the inventory staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table; give a numeric ``partition_column`` and bounds to read it in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
               column_types: str | None = None) -> None:
    """Append (or otherwise write) rows to a table; each partition writes its own rows.

    ``column_types`` sets the database types of created columns, for
    example ``"ProductID VARCHAR(32), StoreID VARCHAR(16)"``.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
