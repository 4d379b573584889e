"""Landed feed files read as streams, through the incremental feed runner."""

import datetime as dt
import os

from pyspark.sql import functions as F
from larder.sources.feeds import read_delivery_files

HEADER = "TransactionID;TransactionDateTime;StoreID;ProductDetailsJson;PaymentMethod\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_delivery_csv_typed_fields(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "inbound_deliveries", "2025-01-05")
    # Made-up delivery note lines; one quantity is not a number.
    write(os.path.join(landing, "d.csv"),
          "ReceiptID,ShipmentDate,StoreID,SupplierID,ProductID,ProductName,QuantityShipped,UnitOfMeasure,UnitCost,"
          "TotalCost,ExpiryDate,Remarks\n"
          "R1,2025-01-04,S1,SUP1,P1,Milk,12,ea,1.5,18.0,,ann@example.com\n"
          "R2,-,S1,SUP1,P1,Milk,twelve,ea,1.5,18.0,2025-01-09,\n")
    df = read_delivery_files(spark, os.path.join(scratch_dir, "inbound_deliveries"))
    got = {r.ReceiptID: (r.ShipmentDate, r.QuantityShipped, r.ExpiryDate) for r in df.collect()}
    assert got == {"R1": ("2025-01-04", 12.0, None), "R2": ("-", None, "2025-01-09")}
    assert df.where(F.col("file_arrived_at").isNull()).count() == 0


def test_hours_are_final_and_leave_the_state_once_late_rows_are_not_expected(spark, scratch_dir):
    from larder.sources.feeds import read_landed_rows
    from larder.streaming.loads import hourly_loads, run_hourly_loads

    schema = "LoadTimestamp timestamp, ProcessingDate date"
    landing, path, checkpoint = (os.path.join(scratch_dir, n) for n in ("landed", "hours", "checkpoint"))

    def land(*hours):
        times = [(dt.datetime(2025, 1, 1, h, 10), None) for h in hours]
        spark.createDataFrame(times, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = read_landed_rows(spark, landing, spark.createDataFrame([], schema).schema, streaming=True)
        return run_hourly_loads(spark, stream, path, checkpoint)["stateOperators"][0]["numRowsTotal"]

    assert land(1, 1, 2) == 2
    assert land(9) == 1  # hours 1 and 2 are written, only hour 9 is open
    assert land(1, 20) == 1  # a row of hour 1 comes too late
    written = {r.loaded_from.hour: r.rows for r in spark.read.parquet(path).collect()}
    assert written == {1: 2, 2: 1, 9: 1}
    assert hourly_loads(spark.read.schema(schema).parquet(landing)).where("loaded_from < '2025-01-01 02:00'").first().rows == 3
