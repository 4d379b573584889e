"""One-shot spreadsheet intake over arriving files.

Each micro-batch of workbook rows is appended to a cells log partitioned by
``load_date``; the staging tables of the three kinds are then rebuilt for the
load dates the batch touched.  An intake batch (one arrival time) always
falls in one load date, so a rebuild sees all of its rows even when its files
were split over micro-batches, and a replay rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import intake
from larder.sources.snapshots import read_if_there
from larder.sources.tables import replace_partitions
from larder.streaming.common import read_back, run_available, write_batch


def staging_path(root: str, kind: intake.IntakeKind) -> str:
    return f"{root.rstrip('/')}/staging/{kind.name}"


def _cells_log(root: str) -> str:
    return f"{root.rstrip('/')}/cells_log"


def process_cells(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Log one batch of uploaded rows and restage the load dates it touched."""
    uploads = batch.where(intake.is_upload(F.col("source_file"))).withColumn(
        "load_date", intake.utc_date(F.col("file_arrived_at")))
    write_batch(uploads, _cells_log(root), batch_id, ["load_date"])
    schema = T.StructType(list(batch.schema.fields) + [T.StructField("load_date", T.DateType())])
    cells = read_back(spark, _cells_log(root), schema, with_batch=True)
    touched = cells.where(F.col("batch_id") == batch_id).select("load_date").distinct()
    rows = cells.join(touched, "load_date", "left_semi").drop("batch_id", "load_date")
    for kind in intake.KINDS.values():
        replace_partitions(intake.stage(rows, kind), staging_path(root, kind), ["load_date"])


def run_intake(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Stage every workbook file that arrived since the last run, then stop; empty runs write nothing."""
    run_available(stream, lambda b, i: process_cells(spark, root, b, i), checkpoint, name="master_intake")


def read_staging(spark: SparkSession, root: str, kind: intake.IntakeKind, schema: T.StructType) -> DataFrame:
    """A staging table; empty when no file of that kind has arrived yet."""
    return read_if_there(spark, staging_path(root, kind), schema).select(*schema.fieldNames())
