"""Readers for landed feed files, batch or streaming.

Each reader returns raw feed rows with two file columns added from the
file source's metadata: ``source_file`` (the file path) and
``file_arrived_at`` (the file's modification time).  Files may sit in
``<feed>/YYYY-MM-DD/`` folders; nested folders are searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "TransactionID", "TransactionDateTime", "StoreID", "ProductDetailsJson", "PaymentMethod")])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("ReceiptID", T.StringType()),
    T.StructField("ShipmentDate", T.StringType()),
    T.StructField("StoreID", T.StringType()),
    T.StructField("SupplierID", T.StringType()),
    T.StructField("ProductID", T.StringType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("QuantityShipped", T.DoubleType()),
    T.StructField("UnitOfMeasure", T.StringType()),
    T.StructField("UnitCost", T.DoubleType()),
    T.StructField("TotalCost", T.DoubleType()),
    T.StructField("ExpiryDate", T.StringType()),
    T.StructField("Remarks", T.StringType()),
])

_LINE_ITEM = T.StructType([
    T.StructField("LineNumber", T.IntegerType()),
    T.StructField("ProductID", T.StringType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("CategoryID", T.StringType()),
    T.StructField("SupplierID", T.StringType()),
    T.StructField("StoreID", T.StringType()),
    T.StructField("UnitOfMeasure", T.StringType()),
    T.StructField("StoreInventory", T.StructType([
        T.StructField("CurrentStock", T.IntegerType()),
        T.StructField("SafetyStock", T.IntegerType()),
        T.StructField("ReorderPoint", T.IntegerType()),
    ])),
    T.StructField("ForecastedDemand", T.IntegerType()),
    T.StructField("ForecastConfidence", T.DoubleType()),
    T.StructField("RecommendedQuantity", T.IntegerType()),
    T.StructField("UnitCost", T.DoubleType()),
    T.StructField("TotalCost", T.DoubleType()),
    T.StructField("ExpectedDeliveryDate", T.DateType()),
    T.StructField("Priority", T.StringType()),
    T.StructField("HistoricalMetrics", T.StructType([
        T.StructField("AvgDailySales", T.DoubleType()),
        T.StructField("StockoutRisk", T.DoubleType()),
        T.StructField("SeasonalityFactor", T.DoubleType()),
    ])),
])
ORDERS_SCHEMA = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("GeneratedDateTime", T.TimestampType()),
    T.StructField("OrderDate", T.DateType()),
    T.StructField("ModelMetadata", T.StructType([
        T.StructField("ModelVersion", T.StringType()),
        T.StructField("ModelType", T.StringType()),
        T.StructField("TrainingDate", T.DateType()),
        T.StructField("OverallConfidence", T.DoubleType()),
    ])),
    T.StructField("LineItems", T.ArrayType(_LINE_ITEM)),
    T.StructField("OrderSummary", T.StructType([
        T.StructField("TotalLineItems", T.IntegerType()),
        T.StructField("TotalOrderValue", T.DoubleType()),
        T.StructField("HighPriorityItems", T.IntegerType()),
        T.StructField("ItemsNeedingStockoutPrevention", T.IntegerType()),
    ])),
])

FILE_COLUMNS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_arrived_at", T.TimestampType()),
])


def with_file_columns(schema: T.StructType) -> T.StructType:
    """A raw feed schema plus the two file columns."""
    return T.StructType(list(schema.fields) + list(FILE_COLUMNS.fields))


def _tag(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_arrived_at"),
    )


def _reader(spark: SparkSession, streaming: bool):
    return spark.readStream if streaming else spark.read


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType, sep: str, streaming: bool = False,
                  escape: str = "\\", max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV files with a header under a fixed schema; fields bind by position.

    Empty or badly typed fields become NULL.  ``escape`` defaults to the CSV
    reader's backslash; pass ``'"'`` for files that double their quotes.
    """
    reader = (
        _reader(spark, streaming).schema(schema)
        .option("header", "true").option("sep", sep).option("escape", escape)
        .option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
    )
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _tag(reader.csv(path))


def read_parquet_feed(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under a fixed (possibly nested) schema."""
    reader = _reader(spark, streaming).schema(schema).option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _tag(reader.parquet(path))


def read_sales_files(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Till files: ';'-separated CSV with a header."""
    return read_csv_feed(spark, path, SALES_SCHEMA, ";", streaming, **options)


def read_delivery_files(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Delivery notes: ','-separated CSV with a header."""
    return read_csv_feed(spark, path, DELIVERIES_SCHEMA, ",", streaming, **options)


def read_order_files(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Replenishment orders: nested Parquet."""
    return read_parquet_feed(spark, path, ORDERS_SCHEMA, streaming, **options)


def read_landed_rows(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet drops that already carry ``source_file`` and ``file_arrived_at`` as columns."""
    reader = _reader(spark, streaming).schema(schema).option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
