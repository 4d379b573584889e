"""Supplier orders feed: forecast-driven orders to silver, quarantine, gold and monitoring.

Input rows are nested orders (header, ``LineItems`` array, summary) plus
``source_file`` and ``file_arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import folder_date, folder_date_text, round_half_up, within_tolerance
from larder.operators import lookups, quality
from larder.operators.frames import require_columns
from larder.operators.lookups import with_dimension

FEED = "supplier_orders"
AUDIT = ["LoadTimestamp", "SourceFileName", "ProcessingDate"]
HEADER = ["OrderID", "GeneratedDateTime", "OrderDate"]
LINE_FIELDS = [
    "ProductID", "ProductName", "CategoryID", "SupplierID", "StoreID", "UnitOfMeasure", "StoreInventory",
    "ForecastedDemand", "ForecastConfidence", "RecommendedQuantity", "UnitCost", "TotalCost",
    "ExpectedDeliveryDate", "Priority", "HistoricalMetrics",
]
PRICE_TOLERANCE = 0.01
THRESHOLD_FACTOR = 3

SILVER_COLUMNS = [
    "OrderID", "GeneratedDateTime", "StoreID", "OrderDate", "ExpectedDeliveryDate", "ProductID", "ProductName",
    "CategoryID", "DepartmentID", "Description", "UnitOfMeasure", "SupplierID", "StoreInventory",
    "ForecastedDemand", "ForecastConfidence", "RecommendedQuantity", "UnitCost", "TotalCost", "Priority",
    "HistoricalMetrics", "SupplierPrice", "ThresholdQuantity", *AUDIT,
]
GOLD_COLUMNS = [
    "OrderID", "OrderDate", "ExpectedDeliveryDate", "SupplierID", "StoreID", "ProductID", "ProductName",
    "UnitOfMeasure", "RecommendedQuantity", "UnitCost", "TotalCost", "Priority", "LoadTimestamp", "ProcessingDate",
]

def expectations() -> dict[str, Column]:
    """Named silver expectations; they report and never drop rows."""
    return {
        "valid_order_id": F.col("OrderID").isNotNull(),
        "valid_store": F.col("StoreID").isNotNull(),
        "valid_product": F.col("ProductID").isNotNull(),
        "valid_supplier": F.col("SupplierID").isNotNull(),
        "valid_expected_delivery": F.col("ExpectedDeliveryDate").isNotNull(),
        "valid_generated_datetime": F.col("GeneratedDateTime").isNotNull(),
        "valid_quantity": F.col("RecommendedQuantity") > 0,
        "valid_unit_cost": F.col("UnitCost") > 0,
        "valid_forecast_confidence": F.col("ForecastConfidence").between(0, 1),
    }


def bronze(raw: DataFrame) -> DataFrame:
    """Every landed order, nested structure kept, with audit columns."""
    return raw.select(
        "OrderID", "GeneratedDateTime", "OrderDate", "ModelMetadata", "LineItems", "OrderSummary",
        F.col("file_arrived_at").alias("LoadTimestamp"),
        F.col("source_file").alias("SourceFileName"),
        folder_date("source_file", FEED).alias("ProcessingDate"),
    )


def lines(bronze_df: DataFrame) -> DataFrame:
    """One row per order line with the header fields; NULL or empty item arrays give none."""
    exploded = bronze_df.select(*HEADER, F.explode("LineItems").alias("_item"), *AUDIT)
    return exploded.select(*HEADER, *[F.col("_item")[f].alias(f) for f in LINE_FIELDS], *AUDIT)


def safety_limits(thresholds: DataFrame) -> DataFrame:
    """One limit per (ProductID, StoreID): pairs with several complete rows are rejected.

    Rows with a NULL product, store or limit are dropped first.
    """
    complete = require_columns(thresholds, ["ProductID", "StoreID", "ThresholdQuantity"])
    grouped = complete.groupBy("ProductID", "StoreID").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ThresholdQuantity").alias("ThresholdQuantity")
    )
    return grouped.where(F.col("_rows") == 1).select("ProductID", "StoreID", "ThresholdQuantity")


def duplicate_limit_keys(thresholds: DataFrame) -> DataFrame:
    """Pairs with two or more complete limit rows, which the order checks reject."""
    complete = require_columns(thresholds, ["ProductID", "StoreID", "ThresholdQuantity"])
    return (
        complete.groupBy("ProductID", "StoreID")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("ThresholdQuantity").alias("distinct_limits"),
            F.min("ThresholdQuantity").alias("min_limit"),
            F.max("ThresholdQuantity").alias("max_limit"),
        )
        .where(F.col("row_count") >= 2)
        .select("ProductID", "StoreID", F.col("row_count").cast("long"), F.col("distinct_limits").cast("long"),
                "min_limit", "max_limit")
    )


def _records(bronze_df: DataFrame) -> DataFrame:
    """Lines plus one line-less row per order whose item array is NULL or empty."""
    exploded = bronze_df.select(*HEADER, "LineItems", F.posexplode_outer("LineItems").alias("_pos", "_item"), *AUDIT)
    return exploded.select(
        *HEADER, F.col("LineItems").isNotNull().alias("has_items"), "_pos",
        *[F.col("_item")[f].alias(f) for f in LINE_FIELDS], *AUDIT,
    )


def _with_masters(records: DataFrame, products: DataFrame, costs: DataFrame, limits: DataFrame) -> DataFrame:
    """Records joined once to products, current supplier costs and safety limits."""
    df = with_dimension(records, products, "ProductID", "pm_",
                        columns=["ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure"])
    df = with_dimension(df, costs, "ProductID", "sc_", columns=["SupplierID", "SupplierPrice"])
    return with_dimension(df, limits, ["ProductID", "StoreID"], "th_")


def _checked(bronze_df: DataFrame, products: DataFrame, costs: DataFrame, limits: DataFrame) -> DataFrame:
    return _with_masters(_records(bronze_df), products, costs, limits)


def _flags() -> dict[str, Column]:
    is_line = F.col("_pos").isNotNull()
    complete = (
        is_line
        & F.col("OrderID").isNotNull() & F.col("StoreID").isNotNull() & F.col("ProductID").isNotNull()
        & F.col("SupplierID").isNotNull() & F.col("RecommendedQuantity").isNotNull()
        & (F.col("ProductID") != "-") & (F.col("SupplierID") != "-")
    )
    positive = complete & (F.col("RecommendedQuantity") > 0)
    timely = positive & F.coalesce(F.col("ExpectedDeliveryDate") >= F.col("OrderDate"), F.lit(False))
    supplier = F.coalesce(F.col("sc_SupplierID") == F.col("SupplierID"), F.lit(False))
    price = F.col("sc_SupplierPrice")
    in_tolerance = supplier & F.coalesce(within_tolerance(F.col("UnitCost"), price, PRICE_TOLERANCE), F.lit(False))
    limit = F.col("th_ThresholdQuantity")
    under_cap = limit.isNull() | (F.col("RecommendedQuantity") <= _cap(limit))
    return dict(is_line=is_line, complete=complete, positive=positive, timely=timely, supplier=supplier,
                in_tolerance=in_tolerance, under_cap=under_cap, limit=limit, price=price)


def _cap(limit: Column) -> Column:
    """The largest quantity that a safety limit allows, in 64 bits."""
    return limit.cast("long") * THRESHOLD_FACTOR


def silver(bronze_df: DataFrame, products: DataFrame, costs: DataFrame, limits: DataFrame) -> DataFrame:
    """Complete, timely order lines of current products at the supplier's price and within 3x the limit.

    Costs are rounded half-up to 2 places after the checks.
    """
    return _silver_from_checked(_checked(bronze_df, products, costs, limits))


def _silver_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(_accepted()).select(
        "OrderID", "GeneratedDateTime", "StoreID", "OrderDate", "ExpectedDeliveryDate", "ProductID",
        F.coalesce(F.col("pm_ProductName"), F.col("ProductName")).alias("ProductName"),
        *[F.col(f"pm_{c}").alias(c) for c in ("CategoryID", "DepartmentID", "Description", "UnitOfMeasure")],
        "SupplierID", "StoreInventory", "ForecastedDemand", "ForecastConfidence", "RecommendedQuantity",
        round_half_up(F.col("UnitCost")).alias("UnitCost"), round_half_up(F.col("TotalCost")).alias("TotalCost"),
        "Priority", "HistoricalMetrics", F.col("sc_SupplierPrice").alias("SupplierPrice"),
        F.col("th_ThresholdQuantity").alias("ThresholdQuantity"), *AUDIT,
    )


def _accepted() -> Column:
    f = _flags()
    return (
        f["timely"] & (F.col("UnitCost") > 0) & F.col("pm_known") & f["in_tolerance"]
        & F.coalesce(f["under_cap"], F.lit(False))
    )


def _rules() -> list[Column]:
    f = _flags()
    known = f["timely"] & F.col("pm_known")
    return [
        quality.rule(~f["is_line"] & ~F.col("has_items"), "MISSING_ITEMS", "LineItems array null/empty"),
        quality.rule(f["is_line"] & ~f["complete"], "MISSING_COLUMNS", "Missing required fields", "line"),
        quality.rule(f["complete"] & (F.col("RecommendedQuantity") <= 0), "INVALID_QUANTITY",
                     "RecommendedQuantity <= 0", "line"),
        quality.rule(f["positive"] & (F.col("ExpectedDeliveryDate") < F.col("OrderDate")), "PAST_DELIVERY_DATE",
                     "ExpectedDeliveryDate in past", "line"),
        quality.rule(f["timely"] & ~F.col("pm_known"), "PRODUCT_NOT_FOUND", "ProductID not in master", "line"),
        quality.rule(known & ~f["supplier"], "SUPPLIER_NOT_FOUND", "SupplierID/ProductID combination not found",
                     "line"),
        quality.rule(known & f["supplier"] & (F.abs(F.col("UnitCost") - f["price"]) > F.lit(PRICE_TOLERANCE)),
                     "PRICE_MISMATCH", "UnitCost deviates >0.01 from supplier price", "line"),
        quality.rule(known & (F.col("UnitCost") < 0), "NEGATIVE_UNIT_PRICE", "UnitCost negative", "line"),
        quality.rule(known & f["in_tolerance"] & (F.col("UnitCost") >= 0) & f["limit"].isNotNull()
                     & (F.col("RecommendedQuantity") > _cap(f["limit"])),
                     "EXCEEDS_THRESHOLD", "RecommendedQuantity exceeds 3x safety threshold", "line"),
    ]


def _order_category() -> Column:
    return F.coalesce(F.date_format("OrderDate", "yyyy-MM-dd"), folder_date_text("SourceFileName", FEED))


def quarantine(bronze_df: DataFrame, products: DataFrame, costs: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per broken rule, from MISSING_ITEMS on the order to EXCEEDS_THRESHOLD on a line."""
    tagged = quality.tag_violations(_checked(bronze_df, products, costs, limits), _rules())
    line = F.col("_rule_level") == "line"
    return tagged.select(
        "OrderID", "OrderDate", "GeneratedDateTime",
        *[F.when(line, F.col(c)).alias(c) for c in
          ("StoreID", "ProductID", "SupplierID", "RecommendedQuantity", "UnitCost", "ExpectedDeliveryDate")],
        "Reason", "InvalidationType", _order_category().alias("OrderDateCategory"), *AUDIT,
    )


def gold(silver_df: DataFrame) -> DataFrame:
    """Reporting projection of validated lines: one row per silver row."""
    return silver_df.select(*GOLD_COLUMNS)


def invalid_summary(quarantine_df: DataFrame) -> DataFrame:
    return quality.invalid_summary(quarantine_df, "OrderDateCategory", first_seen=False)


def valid_category() -> Column:
    return F.coalesce(F.date_format("OrderDate", "yyyy-MM-dd"), F.lit("UNKNOWN")).alias("OrderDateCategory")


def feed_metrics(silver_df: DataFrame, quarantine_df: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """Valid lines against quarantine rows per order date; invalid categories are kept as they are."""
    return quality.feed_metrics(
        silver_df.select(valid_category()), quarantine_df.select("OrderDateCategory"), "OrderDateCategory",
        generated_at,
    )


def feed_metrics_one_pass(bronze_df: DataFrame, products: DataFrame, costs: DataFrame, limits: DataFrame,
                          generated_at: Column | None = None) -> DataFrame:
    """The same figures as :func:`feed_metrics` from one scan of the orders."""
    checked = _checked(bronze_df, products, costs, limits)
    entries = F.array(
        F.struct(F.coalesce(F.date_format("OrderDate", "yyyy-MM-dd"), F.lit("UNKNOWN")).alias("OrderDateCategory"),
                 F.when(_accepted(), 1).otherwise(0).alias("_v"), F.lit(0).alias("_i")),
        F.struct(_order_category().alias("OrderDateCategory"), F.lit(0).alias("_v"),
                 quality.fired_count(_rules()).alias("_i")),
    )
    counts = checked.select(F.inline(entries))
    return quality.metrics_from_indicators(counts, "OrderDateCategory", generated_at)


def outcomes(bronze_df: DataFrame, products: DataFrame, costs: DataFrame, limits: DataFrame) -> DataFrame:
    """(ProcessingDate, accepted, quarantined) of every order line and every order without lines."""
    return _checked(bronze_df, products, costs, limits).select(
        "ProcessingDate", F.coalesce(_accepted(), F.lit(False)).alias("accepted"), (quality.fired_count(_rules()) > 0).alias("quarantined"))


def newly_accepted(bronze_df: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Silver rows of the lines that the masters ``before`` reject and those ``after`` accept."""
    records = lookups.with_changed_keys(_records(bronze_df), before, after)
    judged = _with_masters(records, before["products"], before["costs"], before["limits"])
    rejected = judged.where(~F.coalesce(_accepted(), F.lit(False))).select(*records.columns)
    return _silver_from_checked(_with_masters(rejected, after["products"], after["costs"], after["limits"]))


def expectation_counts(silver_df: DataFrame) -> DataFrame:
    return quality.expectation_counts(silver_df, expectations())


def threshold_check(lines_df: DataFrame, limits: DataFrame) -> DataFrame:
    """Every line with a product and store against its safety limit and the 3x cap."""
    keyed = lines_df.where(F.col("ProductID").isNotNull() & F.col("StoreID").isNotNull())
    joined = with_dimension(keyed, limits, ["ProductID", "StoreID"], "th_")
    limit = F.col("th_ThresholdQuantity")
    cap = _cap(limit)
    return joined.select(
        "OrderID", "ProductID", "StoreID", "RecommendedQuantity", limit.alias("ThresholdQuantity"),
        cap.try_cast("int").alias("cap"),
        F.when(limit.isNull(), F.lit(True)).otherwise(F.col("RecommendedQuantity") <= cap).alias("within"),
    )


def summary_check(bronze_df: DataFrame, tol: float = 0.01) -> DataFrame:
    """Each order's summary block against its own lines (count and total value)."""
    items = F.col("LineItems")
    line_value = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["TotalCost"], F.lit(0.0)))
    df = bronze_df.where(items.isNotNull()).select(
        "OrderID", "SourceFileName", F.size(items).alias("line_count"),
        F.col("OrderSummary.TotalLineItems").alias("summary_lines"), line_value.alias("line_value"),
        F.col("OrderSummary.TotalOrderValue").alias("summary_value"),
    )
    consistent = F.coalesce(
        (F.col("line_count") == F.col("summary_lines"))
        & (F.abs(F.col("line_value") - F.col("summary_value")) <= F.lit(tol)),
        F.lit(False),
    )
    return df.select("OrderID", "SourceFileName", "line_count", "summary_lines", "line_value", "summary_value",
                     consistent.alias("consistent"))
