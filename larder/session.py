"""Session helpers shared by batch and streaming jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings that suit every job in this package: adaptive execution for
#: runtime re-planning (coalescing small shuffles, splitting skewed join
#: partitions, converting to broadcast joins when a side turns out small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "larder", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there, so that they survive the
    loss of any executor.  The setting belongs to the cluster; this function
    only reads it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the shared checkpoint folder, for tables that a job writes and reads again.

    A local session without ``spark.checkpoint.dir`` gets a temporary folder;
    on a cluster the setting is required.
    """
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        if not spark.conf.get("spark.master", "").startswith("local") or "cluster" in spark.conf.get("spark.master", ""):
            raise
        root = f"file://{tempfile.mkdtemp(prefix='larder-')}"
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str = "saved") -> DataFrame:
    """``df`` written once to the shared folder and read back, so that no later step computes it again.

    What the write shuffled is removed from the executors' disks as soon as it
    is done, not only when the driver next collects garbage.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
