"""Sales feed: till baskets from bronze to silver, quarantine, gold and monitoring.

Input rows (``raw``) carry the five till columns as text plus the landed
file's ``source_file`` and ``file_arrived_at``; see
:func:`larder.sources.feeds.read_sales_files` for reading landed CSV files
into that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import (
    folder_date,
    folder_date_text,
    join_reasons,
    parse_basket,
    reason_if,
    sale_date,
)
from larder.operators import lookups, quality
from larder.operators.lookups import with_dimension

FEED = "daily_sales"
RAW_COLUMNS = ["TransactionID", "TransactionDateTime", "StoreID", "ProductDetailsJson", "PaymentMethod"]
AUDIT = ["LoadTimestamp", "SourceFileName", "ProcessingDate"]

SILVER_COLUMNS = [
    "TransactionID", "TransactionDateTime", "TransactionDate", "StoreID", "ProductID", "ProductName",
    "CategoryID", "DepartmentID", "Description", "UnitOfMeasure", "Quantity", "UnitPrice", "TotalAmount",
    "PaymentMethod", *AUDIT,
]
QUARANTINE_COLUMNS = [
    "TransactionID", "TransactionDateTime", "TransactionDate", "StoreID", "PaymentMethod", "ProductID",
    "Quantity", "UnitPrice", "Reason", "InvalidationType", "TransactionDateCategory", *AUDIT,
]
GOLD_KEYS = ["TransactionDate", "StoreID", "ProductID", "ProductName", "CategoryID", "UnitPrice"]

def expectations() -> dict[str, Column]:
    """Named silver expectations; they report and never drop rows."""
    return {
        "valid_product": F.col("ProductID").isNotNull(),
        "valid_quantity": F.col("Quantity") > 0,
        "valid_price": F.col("UnitPrice") > 0,
    }


def bronze(raw: DataFrame) -> DataFrame:
    """Every landed row with the sale date and the audit columns.

    ``TransactionDate`` is the date of a strict ``yyyy-MM-dd HH:mm:ss``
    parse (NULL otherwise); ``ProcessingDate`` is the file's folder date.
    """
    return raw.select(
        *RAW_COLUMNS,
        sale_date("TransactionDateTime").alias("TransactionDate"),
        F.col("file_arrived_at").alias("LoadTimestamp"),
        F.col("source_file").alias("SourceFileName"),
        folder_date("source_file", FEED).alias("ProcessingDate"),
    )


def _line_columns(line: Column) -> list[Column]:
    quantity = line["Quantity"]
    price = line["UnitPrice"]
    return [
        line["ProductID"].alias("ProductID"),
        quantity.alias("Quantity"),
        price.alias("UnitPrice"),
        (quantity.cast("long") * price.cast("long")).alias("TotalAmount"),
    ]


def lines(bronze_df: DataFrame) -> DataFrame:
    """One row per basket line with its 64-bit ``TotalAmount``.

    Baskets that do not parse, and empty baskets, give no lines.
    """
    exploded = bronze_df.select("*", F.explode(parse_basket("ProductDetailsJson")).alias("_line"))
    return exploded.select(
        "TransactionID", "TransactionDateTime", "StoreID", "PaymentMethod", "TransactionDate",
        *_line_columns(F.col("_line")), *AUDIT,
    )


def _records(bronze_df: DataFrame) -> DataFrame:
    """Lines plus one line-less row for each basket without lines.

    ``_parsed`` is false when the text gives no parse; ``_pos`` is NULL on the
    line-less row, so transaction-level rules fire once per input row.
    """
    parsed = bronze_df.select("*", parse_basket("ProductDetailsJson").alias("_basket"))
    exploded = parsed.select("*", F.posexplode_outer("_basket").alias("_pos", "_line"))
    return exploded.select(
        *RAW_COLUMNS, "TransactionDate", *AUDIT, F.col("_basket").isNotNull().alias("_parsed"), "_pos", *_line_columns(F.col("_line")),
    )


def _with_masters(records: DataFrame, products: DataFrame) -> DataFrame:
    """Records joined once to the current products, ready for silver and quarantine."""
    return with_dimension(records, products, key="ProductID", prefix="pm_",
                          columns=["ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure"])


def _checked(bronze_df: DataFrame, products: DataFrame) -> DataFrame:
    return _with_masters(_records(bronze_df), products)


def _accepted(df: DataFrame) -> Column:
    required = ["TransactionID", "TransactionDateTime", "TransactionDate", "StoreID", "ProductID"]
    cond = F.col("_pos").isNotNull() & F.col("pm_known")
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def silver(bronze_df: DataFrame, products: DataFrame) -> DataFrame:
    """Validated lines of known current products, enriched from the master.

    Needs transaction ID, date-time, sale date, store and product, quantity
    and price above 0, and a current product with exactly that ID.  A NULL
    payment method is allowed.
    """
    return silver_from_checked(_checked(bronze_df, products))


def silver_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(_accepted(checked)).select(
        "TransactionID", "TransactionDateTime", "TransactionDate", "StoreID", "ProductID",
        *[F.col(f"pm_{c}").alias(c) for c in ("ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure")],
        "Quantity", "UnitPrice", "TotalAmount", "PaymentMethod", *AUDIT,
    )


def _category() -> Column:
    return F.coalesce(F.date_format("TransactionDate", "yyyy-MM-dd"), folder_date_text("SourceFileName", FEED))


def quarantine(bronze_df: DataFrame, products: DataFrame) -> DataFrame:
    """One row per broken rule: JSON_PARSE_ERROR, PRODUCT_NOT_FOUND, QUALITY_VIOLATION, MISSING_COLUMNS.

    Rules fire independently, so a record can appear several times.  Line
    columns are NULL on the transaction-level rules; the date category is
    NULL on QUALITY_VIOLATION rows.
    """
    return quarantine_from_checked(_checked(bronze_df, products))


def _rules(on_every_line: bool = False) -> list[Column]:
    """The quarantine rules; those of a whole till row fire on its first line only, unless ``on_every_line``."""
    is_line = F.col("_pos").isNotNull()
    first_of_record = F.lit(on_every_line) | F.col("_pos").isNull() | (F.col("_pos") == 0)
    pid, qty, price = F.col("ProductID"), F.col("Quantity"), F.col("UnitPrice")
    quality_reason = join_reasons(
        reason_if(pid.isNull() | (pid == ""), "ProductID null"),
        reason_if(qty.isNull(), "Quantity null"),
        reason_if(qty <= 0, "Quantity <=0"),
        reason_if(price.isNull(), "UnitPrice null"),
        reason_if(price <= 0, "UnitPrice <=0"),
    )
    missing_reason = join_reasons(
        reason_if(F.col("TransactionID").isNull(), "TransactionID null"),
        reason_if(F.col("TransactionDateTime").isNull(), "DateTime null"),
        reason_if(F.col("StoreID").isNull(), "StoreID is null"),
        reason_if(F.col("PaymentMethod").isNull(), "PaymentMethod is null"),
    )
    return [
        quality.rule(~F.col("_parsed"), "JSON_PARSE_ERROR", "JSON parse failed", "row"),
        quality.rule(is_line & ~F.col("pm_known"), "PRODUCT_NOT_FOUND", "Product not found", "line"),
        quality.rule(is_line & quality_reason.isNotNull(), "QUALITY_VIOLATION", quality_reason, "quality"),
        quality.rule(first_of_record & missing_reason.isNotNull(), "MISSING_COLUMNS", missing_reason, "row"),
    ]


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    tagged = quality.tag_violations(checked, _rules())
    row_level = F.col("_rule_level") == "row"
    return tagged.select(
        "TransactionID", "TransactionDateTime", "TransactionDate", "StoreID", "PaymentMethod",
        *[F.when(~row_level, F.col(c)).alias(c) for c in ("ProductID", "Quantity", "UnitPrice")],
        "Reason", "InvalidationType",
        F.when(F.col("_rule_level") != "quality", _category()).alias("TransactionDateCategory"),
        *AUDIT,
    )


def gold(silver_df: DataFrame, keys: list[str] = GOLD_KEYS) -> DataFrame:
    """Daily totals per store, product and unit price; 64-bit sums, latest load and folder date.

    If one master judged all lines, its texts follow from the product ID, and
    ``keys`` without them give the same totals in less memory.
    """
    return silver_df.groupBy(*keys).agg(
        F.sum("Quantity").cast("long").alias("TotalQuantity"),
        F.sum("TotalAmount").cast("long").alias("TotalAmount"),
        F.max("LoadTimestamp").alias("LoadTimestamp"),
        F.max("ProcessingDate").alias("ProcessingDate"),
    )


def invalid_summary(quarantine_df: DataFrame) -> DataFrame:
    """Reject counts per date category, type and reason (NULL category is its own group)."""
    return quality.invalid_summary(quarantine_df, "TransactionDateCategory", first_seen=True)


def metrics_category() -> Column:
    """Date category for feed metrics: sale date, else folder date, else 'UNKNOWN'."""
    return quality.unknown_if_empty(_category()).alias("TransactionDateCategory")


def feed_metrics(silver_df: DataFrame, quarantine_df: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """Valid silver lines against quarantine rows per sale date (grains mixed, overlaps counted)."""
    return quality.feed_metrics(
        silver_df.select(metrics_category()),
        quarantine_df.select(metrics_category()),
        "TransactionDateCategory",
        generated_at,
    )


def feed_metrics_one_pass(bronze_df: DataFrame, products: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """The same figures as :func:`feed_metrics` from one scan of the records.

    Each record line counts 1 valid when silver accepts it and 1 invalid per
    quarantine rule it fires; both use the record's own date category.
    """
    checked = _checked(bronze_df, products)
    counts = checked.select(
        metrics_category(),
        F.when(_accepted(checked), 1).otherwise(0).alias("_v"),
        quality.fired_count(_rules()).alias("_i"),
    )
    return quality.metrics_from_indicators(counts, "TransactionDateCategory", generated_at)


def outcomes(bronze_df: DataFrame, products: DataFrame) -> DataFrame:
    """(ProcessingDate, accepted, quarantined) of every basket line and every till row without lines."""
    checked = _checked(bronze_df, products)
    return checked.select("ProcessingDate", F.coalesce(_accepted(checked), F.lit(False)).alias("accepted"),
                          (quality.fired_count(_rules(on_every_line=True)) > 0).alias("quarantined"))


def newly_accepted(bronze_df: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Silver rows of the lines that the masters ``before`` reject and those ``after`` accept."""
    records = lookups.with_changed_keys(_records(bronze_df), before, after)
    judged = _with_masters(records, before["products"])
    rejected = judged.where(~F.coalesce(_accepted(judged), F.lit(False))).select(*records.columns)
    return silver_from_checked(_with_masters(rejected, after["products"]))


def expectation_counts(silver_df: DataFrame) -> DataFrame:
    return quality.expectation_counts(silver_df, expectations())


def parse_outcomes(raw: DataFrame) -> DataFrame:
    """Parse outcome of every till row's basket: 'null', 'unparsable', 'empty' or 'ok'.

    ``line_count`` is the number of lines the row gives and ``bad_field_lines``
    those with a NULL product, quantity or price.
    """
    basket = parse_basket("ProductDetailsJson")
    df = raw.select("TransactionID", F.col("source_file").alias("SourceFileName"), "ProductDetailsJson",
                    basket.alias("_b"))
    outcome = (
        F.when(F.col("ProductDetailsJson").isNull(), F.lit("null"))
        .when(F.col("_b").isNull(), F.lit("unparsable"))
        .when(F.size("_b") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    bad = F.size(F.filter("_b", lambda x: x.isNull() | x["ProductID"].isNull() | x["Quantity"].isNull()
                          | x["UnitPrice"].isNull()))
    return df.select(
        "TransactionID", "SourceFileName", outcome.alias("outcome"),
        F.coalesce(F.size("_b"), F.lit(0)).cast("int").alias("line_count"),
        F.coalesce(F.when(F.col("_b").isNotNull(), bad), F.lit(0)).cast("int").alias("bad_field_lines"),
    )
