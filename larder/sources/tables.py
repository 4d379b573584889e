"""Reading and publishing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows at which a clustered write starts a new file.
ROWS_PER_FILE = 5_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def append_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Append to a table partitioned by ``by`` (usually a business date)."""
    df.write.mode("append").partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Rerunning with the same rows rewrites the same partitions, so a retried
    micro-batch or job gives the same table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str) -> None:
    """Publish a recomputed table, replacing the previous contents."""
    df.write.mode("overwrite").parquet(path)


def clustered_write(df: DataFrame, path: str, cluster_by: list[str], mode: str = "append") -> None:
    """Write so that rows with nearby ``cluster_by`` keys share files.

    Rows are range-partitioned on the cluster keys and sorted inside each
    file, which tightens Parquet min/max statistics and lets key lookups skip
    most files and row groups.  Spark merges small ranges, files end at
    ``ROWS_PER_FILE`` rows, and a very common key is split by a hash of its rows.
    """
    ordered = df.repartitionByRange(*cluster_by, F.xxhash64(*df.columns)).sortWithinPartitions(*cluster_by)
    ordered.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
