"""Deliveries feed: supplier delivery-note lines to silver, quarantine, gold and monitoring.

Input rows carry the twelve delivery columns plus ``source_file`` and
``file_arrived_at``.  ``ShipmentDate`` and ``ExpiryDate`` stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import (
    date_category,
    double_text,
    folder_date,
    folder_date_text,
    join_reasons,
    name_key,
    parse_strict_date,
    reason_if,
    within_tolerance,
)
from larder.operators import lookups, quality
from larder.operators.frames import filter_rules, require_columns
from larder.operators.lookups import with_dimension
from larder.operators.scd2 import current_versions

FEED = "inbound_deliveries"
RAW_COLUMNS = [
    "ReceiptID", "ShipmentDate", "StoreID", "SupplierID", "ProductID", "ProductName", "QuantityShipped",
    "UnitOfMeasure", "UnitCost", "TotalCost", "ExpiryDate", "Remarks",
]
AUDIT = ["LoadTimestamp", "SourceFileName", "ProcessingDate"]
REQUIRED = ["ReceiptID", "ShipmentDate", "StoreID", "ProductID", "QuantityShipped", "UnitCost"]
GOLD_KEYS = ["ShipmentDate", "StoreID", "ProductID", "ProductName", "CategoryID", "UnitCost"]
PRICE_TOLERANCE = 0.01

def expectations() -> dict[str, Column]:
    """Named silver expectations; they report and never drop rows."""
    return {
        "valid_receipt_id": F.col("ReceiptID").isNotNull(),
        "valid_product": F.col("ProductID").isNotNull(),
        "valid_store": F.col("StoreID").isNotNull(),
        "valid_quantity": F.col("QuantityShipped") > 0,
        "valid_cost": F.col("UnitCost") >= 0,
    }


def bronze(raw: DataFrame) -> DataFrame:
    """Every landed delivery row with audit columns."""
    return raw.select(
        *RAW_COLUMNS,
        F.col("file_arrived_at").alias("LoadTimestamp"),
        F.col("source_file").alias("SourceFileName"),
        folder_date("source_file", FEED).alias("ProcessingDate"),
    )


def sound() -> Column:
    """All required fields present, quantity above 0 and cost not negative."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col("QuantityShipped") > 0) & (F.col("UnitCost") >= 0)


def _checked(bronze_df: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Rows joined once to current products and current supplier costs."""
    with_products = with_dimension(bronze_df, products, key="ProductID", prefix="pm_",
                                   columns=["ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure"])
    return with_dimension(with_products, costs, "ProductID", "sc_", columns=["SupplierID", "SupplierPrice"])


def _supplier_matches() -> Column:
    return F.col("sc_SupplierID") == F.col("SupplierID")


def silver(bronze_df: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Sound deliveries of current products whose current supplier price matches within 0.01.

    The master's product name and unit replace the file's.
    """
    return _silver_from_checked(_checked(bronze_df, products, costs))


def _silver_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(_accepted()).select(
        "ReceiptID", "ShipmentDate", "StoreID", "SupplierID", "ProductID",
        *[F.col(f"pm_{c}").alias(c) for c in ("ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure")],
        "QuantityShipped", "UnitCost", "TotalCost", "ExpiryDate", *AUDIT,
    )


def _accepted() -> Column:
    return (
        sound()
        & F.col("pm_known")
        & _supplier_matches()
        & within_tolerance(F.col("UnitCost"), F.col("sc_SupplierPrice"), PRICE_TOLERANCE)
    )


def _rules() -> list[Column]:
    missing = join_reasons(*[reason_if(F.col(c).isNull(), f"{c} null") for c in REQUIRED])
    bad_values = join_reasons(
        reason_if(F.col("QuantityShipped") <= 0, "QuantityShipped <=0"),
        reason_if(F.col("UnitCost") < 0, "UnitCost <0"),
    )
    mismatch_reason = F.concat(
        F.lit("Supplier price mismatch: Expected "),
        double_text(F.col("sc_SupplierPrice")),
        F.lit(", Got "),
        double_text(F.col("UnitCost")),
    )
    return [
        quality.rule(missing.isNotNull(), "MISSING_COLUMNS", missing),
        quality.rule(sound() & ~F.col("pm_known"), "PRODUCT_NOT_FOUND", "Product not found"),
        quality.rule(F.col("ProductID").isNotNull() & bad_values.isNotNull(), "QUALITY_VIOLATION", bad_values),
        quality.rule(
            sound() & _supplier_matches()
            & (F.abs(F.col("UnitCost") - F.col("sc_SupplierPrice")) > F.lit(PRICE_TOLERANCE)),
            "SUPPLIER_PRICE_MISMATCH",
            mismatch_reason,
        ),
    ]


def _shipment_category() -> Column:
    return date_category(F.col("ShipmentDate"), folder_date_text("SourceFileName", FEED), ("", "-"))


def quarantine(bronze_df: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per broken rule: MISSING_COLUMNS, PRODUCT_NOT_FOUND, QUALITY_VIOLATION, SUPPLIER_PRICE_MISMATCH."""
    tagged = quality.tag_violations(_checked(bronze_df, products, costs), _rules())
    return tagged.select(
        "ReceiptID", "ShipmentDate", "StoreID", "SupplierID", "ProductID", "ProductName", "QuantityShipped",
        "UnitOfMeasure", "UnitCost", "TotalCost", "ExpiryDate", "Remarks", "Reason", "InvalidationType",
        _shipment_category().alias("ShipmentDateCategory"), *AUDIT,
    )


def gold(silver_df: DataFrame) -> DataFrame:
    """Daily delivered quantity and cost per shipment date, store, product and unit cost."""
    return silver_df.groupBy(*GOLD_KEYS).agg(
        F.sum("QuantityShipped").alias("DeliveredQuantity"),
        F.sum("TotalCost").alias("TotalDeliveryCost"),
        F.max("LoadTimestamp").alias("LoadTimestamp"),
        F.max("ProcessingDate").alias("ProcessingDate"),
    )


def invalid_summary(quarantine_df: DataFrame) -> DataFrame:
    return quality.invalid_summary(quarantine_df, "ShipmentDateCategory", first_seen=True)


def valid_category() -> Column:
    """Valid rows: the shipment date text as given ('-' stays), else the folder date."""
    c = F.coalesce(F.col("ShipmentDate"), folder_date_text("SourceFileName", FEED))
    return quality.unknown_if_empty(c).alias("ShipmentDateCategory")


def invalid_category() -> Column:
    c = F.coalesce(F.col("ShipmentDateCategory"), folder_date_text("SourceFileName", FEED))
    return quality.unknown_if_empty(c).alias("ShipmentDateCategory")


def feed_metrics(silver_df: DataFrame, quarantine_df: DataFrame, generated_at: Column | None = None) -> DataFrame:
    return quality.feed_metrics(
        silver_df.select(valid_category()), quarantine_df.select(invalid_category()), "ShipmentDateCategory",
        generated_at,
    )


def feed_metrics_one_pass(bronze_df: DataFrame, products: DataFrame, costs: DataFrame,
                          generated_at: Column | None = None) -> DataFrame:
    """The same figures as :func:`feed_metrics` from one scan of the delivery rows.

    A row counts 1 valid under its shipment date text (folder date when
    NULL) when silver accepts it, and 1 invalid per fired rule under its
    quarantine category (folder date also for '' and '-').
    """
    checked = _checked(bronze_df, products, costs)
    folder = folder_date_text("SourceFileName", FEED)
    entries = F.array(
        F.struct(quality.unknown_if_empty(F.coalesce(F.col("ShipmentDate"), folder)).alias("ShipmentDateCategory"),
                 F.when(_accepted(), 1).otherwise(0).alias("_v"), F.lit(0).alias("_i")),
        F.struct(quality.unknown_if_empty(_shipment_category()).alias("ShipmentDateCategory"), F.lit(0).alias("_v"),
                 quality.fired_count(_rules()).alias("_i")),
    )
    counts = checked.select(F.inline(entries))
    return quality.metrics_from_indicators(counts, "ShipmentDateCategory", generated_at)


def outcomes(bronze_df: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """(ProcessingDate, accepted, quarantined) of every delivery row."""
    return _checked(bronze_df, products, costs).select(
        "ProcessingDate", F.coalesce(_accepted(), F.lit(False)).alias("accepted"), (quality.fired_count(_rules()) > 0).alias("quarantined"))


def newly_accepted(bronze_df: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Silver rows of the deliveries that the masters ``before`` reject and those ``after`` accept."""
    rows = lookups.with_changed_keys(bronze_df, before, after)
    rejected = _checked(rows, before["products"], before["costs"]).where(~F.coalesce(_accepted(), F.lit(False))).select(*rows.columns)
    return _silver_from_checked(_checked(rejected, after["products"], after["costs"]))


def expectation_counts(silver_df: DataFrame) -> DataFrame:
    return quality.expectation_counts(silver_df, expectations())


def price_diagnosis(bronze_df: DataFrame, costs: DataFrame) -> DataFrame:
    """Sound rows against the product's open cost: MATCH, MISMATCH, OTHER_SUPPLIER or NO_CURRENT_COST."""
    checked = with_dimension(bronze_df.where(sound()), costs.select("ProductID", "SupplierID", "SupplierPrice"),
                             "ProductID", "sc_")
    status = (
        F.when(~F.col("sc_known"), F.lit("NO_CURRENT_COST"))
        .when(~F.coalesce(_supplier_matches(), F.lit(False)), F.lit("OTHER_SUPPLIER"))
        .when(F.abs(F.col("UnitCost") - F.col("sc_SupplierPrice")) > F.lit(PRICE_TOLERANCE), F.lit("MISMATCH"))
        .otherwise(F.lit("MATCH"))
    )
    return checked.select(
        "ReceiptID", "ProductID", "SupplierID", "UnitCost",
        F.col("sc_SupplierID").alias("current_supplier"),
        F.col("sc_SupplierPrice").alias("expected_price"),
        status.alias("status"),
        "SourceFileName",
    )


def total_cost_mismatches(bronze_df: DataFrame, tol: float = 0.01) -> DataFrame:
    """Lines whose stated total differs from quantity x unit cost by more than ``tol``."""
    expected = F.col("QuantityShipped") * F.col("UnitCost")
    return bronze_df.where(
        F.col("QuantityShipped").isNotNull() & F.col("UnitCost").isNotNull() & F.col("TotalCost").isNotNull()
        & (F.abs(expected - F.col("TotalCost")) > F.lit(tol))
    ).select("ReceiptID", "ProductID", "QuantityShipped", "UnitCost", "TotalCost",
             expected.alias("expected_total"), "SourceFileName")


def cost_then_and_now(bronze_df: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Each sound, dated delivery against the cost in force at the end of its shipment day and today's.

    The version in force is found with an equi-join on the product plus a
    range condition on the version bounds; a product has few versions, so
    the join stays near one output row per delivery.
    """
    shipped = parse_strict_date(F.col("ShipmentDate"))
    required = require_columns(bronze_df, ["ReceiptID", "StoreID", "ProductID", "QuantityShipped", "UnitCost"])
    deliveries = filter_rules(
        required, [F.col("QuantityShipped") > 0, F.col("UnitCost") >= 0, shipped.isNotNull()]
    ).select(
        "ReceiptID", "ProductID", "SupplierID", shipped.alias("ShipmentDate"), "UnitCost",
        F.timestamp_seconds(F.unix_date(F.date_add(shipped, 1)).cast("long") * 86400).alias("_day_end"),
    )
    versions = cost_history.select(
        F.col("ProductID").alias("_pid"), F.col("SupplierID").alias("supplier_then"),
        F.col("SupplierPrice").alias("price_then"), F.col("__START_AT").alias("_start"),
        F.col("__END_AT").alias("_end"),
    )
    then = deliveries.join(
        versions,
        (deliveries["ProductID"] == versions["_pid"]) & (versions["_start"] < deliveries["_day_end"])
        & (versions["_end"].isNull() | (versions["_end"] > deliveries["_day_end"])),
        "left",
    )
    now = cost_history.where(F.col("__END_AT").isNull()).select(
        F.col("ProductID").alias("_pid_now"), F.col("SupplierID").alias("_supplier_now"),
        F.col("SupplierPrice").alias("price_now"),
    )
    both = then.join(now, then["ProductID"] == now["_pid_now"], "left")

    def ok(supplier: Column, price: Column) -> Column:
        return F.coalesce(
            (supplier == F.col("SupplierID")) & within_tolerance(F.col("UnitCost"), price, PRICE_TOLERANCE),
            F.lit(False),
        )

    return both.select(
        "ReceiptID", "ProductID", "SupplierID", "ShipmentDate", "UnitCost", "supplier_then", "price_then",
        "price_now", ok(F.col("supplier_then"), F.col("price_then")).alias("ok_then"),
        ok(F.col("_supplier_now"), F.col("price_now")).alias("ok_now"),
    )


def product_suggestions(quarantine_df: DataFrame, product_history: DataFrame) -> DataFrame:
    """Current products that share a present or former name with products rejected as unknown.

    One row per unknown ID and name with the number of its deliveries; without a
    name there are no candidates.
    """
    unknown = quarantine_df.where(F.col("InvalidationType") == "PRODUCT_NOT_FOUND").groupBy(
        F.col("ProductID").alias("unknown_id"), name_key("ProductName").alias("name_key")).agg(F.count(F.lit(1)).alias("deliveries"))
    names = product_history.select("ProductID", name_key("ProductName").alias("name_key")).where("name_key != ''").distinct()
    candidates = names.join(current_versions(product_history), "ProductID", "left_semi").groupBy("name_key").agg(
        F.sort_array(F.collect_list("ProductID")).alias("candidates"))
    return unknown.join(candidates, "name_key", "left").select(
        "unknown_id", "name_key", "deliveries", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))
