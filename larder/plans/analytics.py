"""Sales, delivery and order analytics over the validated feeds.

All reports are grouped aggregates, window functions over already
aggregated rows, or equi-joins on aggregated keys; none gathers a store,
product or file into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import (
    folder_date,
    is_valid_email,
    parse_basket,
    parse_strict_date,
    parse_strict_timestamp_utc,
    sale_date,
)
from larder.operators.scd2 import with_version_at

# Relative standard error of the HLL sketches behind approximate distinct
# counts: lgConfigK = 14 keeps the error far inside 5%, and small sets are
# counted exactly while the sketch is still a coupon list.
HLL_LG_CONFIG_K = 14
#: Columns of a sales line that its product's current master version gives.
_OF_PRODUCT = ["ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure"]


def store_daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct transactions per store and sale day."""
    return silver.groupBy("TransactionDate", "StoreID").agg(
        F.count_distinct("TransactionID").cast("long").alias("transactions"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("Quantity").cast("long").alias("units"),
        F.sum("TotalAmount").cast("long").alias("revenue"),
    )


def payment_method_mix(bronze: DataFrame) -> DataFrame:
    """Share of transactions by normalised payment method per store and sale day."""
    method = F.coalesce(F.upper(F.trim(F.col("PaymentMethod"))), F.lit("UNKNOWN"))
    txns = (
        bronze.where(F.col("TransactionID").isNotNull() & F.col("StoreID").isNotNull()
                     & F.col("TransactionDate").isNotNull())
        .select("TransactionID", "StoreID", "TransactionDate", method.alias("method"))
        .distinct()
    )
    counts = txns.groupBy("TransactionDate", "StoreID", "method").agg(F.count(F.lit(1)).alias("transactions"))
    day = Window.partitionBy("TransactionDate", "StoreID")
    return counts.select(
        "TransactionDate", "StoreID", "method", F.col("transactions").cast("long"),
        (F.col("transactions") / F.sum("transactions").over(day)).alias("share"),
    )


def _distinct_lines(silver: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of the distinct rows of ``silver``.

    What the master says of a product is the same on all its lines, so only its
    ID is compared.  The lines of a basket are brought together first; there a
    digest stands for the columns that nothing else needs, which saves memory.
    """
    others = [c for c in silver.columns if c not in [*keep, *_OF_PRODUCT]]
    baskets = silver.select(*keep, *others).repartition("StoreID", "TransactionID")
    digest = F.xxhash64(*others, *(F.col(c).isNull() for c in others))
    return baskets.select(*keep, digest.alias("_digest")).distinct().select(*keep)


def _baskets(silver: DataFrame) -> DataFrame:
    """One row per distinct basket with lines, units and value; a basket sent again in another file counts once."""
    return (
        _distinct_lines(silver.drop("LoadTimestamp", "SourceFileName", "ProcessingDate"),
                        ["TransactionDate", "StoreID", "TransactionID", "Quantity", "TotalAmount"])
        .groupBy("TransactionDate", "StoreID", "TransactionID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").alias("units"),
            F.sum("TotalAmount").alias("value"),
        )
    )


def basket_size_stats(silver: DataFrame) -> DataFrame:
    """Mean and largest basket per store and day."""
    b = _baskets(silver)
    agg = b.groupBy("TransactionDate", "StoreID").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").alias("_lines"),
        F.sum("units").alias("_units"),
        F.sum("value").alias("_value"),
        F.max("lines").alias("max_lines"),
        F.max("value").alias("max_value"),
    )
    n = F.col("baskets")
    return agg.select(
        "TransactionDate", "StoreID", n.cast("long").alias("baskets"),
        (F.col("_lines") / n).alias("mean_lines"), (F.col("_units") / n).alias("mean_units"),
        (F.col("_value") / n).alias("mean_value"), F.col("max_lines").cast("long"),
        F.col("max_value").cast("long"),
    )


def basket_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per store.

    ``percentile_approx`` keeps a mergeable quantile summary per store, so
    the work is combined map-side; its rank error is about n / accuracy.
    """
    lines = _distinct_lines(silver, ["StoreID", "TransactionID", "TotalAmount"])
    per_basket = lines.groupBy("StoreID", "TransactionID").agg(F.sum("TotalAmount").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = per_basket.groupBy("StoreID").agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
    return agg.select(
        "StoreID", F.col("baskets").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def distinct_products_approx(silver: DataFrame) -> DataFrame:
    """Approximate distinct products and exact lines per store and day (HLL sketch)."""
    agg = silver.groupBy("TransactionDate", "StoreID").agg(
        F.hll_sketch_agg("ProductID", HLL_LG_CONFIG_K).alias("_sketch"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "TransactionDate", "StoreID", F.hll_sketch_estimate("_sketch").cast("long").alias("distinct_products"),
        F.col("lines").cast("long"),
    )


def top_products_per_store(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue per store (ties by product ID)."""
    per_product = silver.groupBy("StoreID", "ProductID").agg(
        F.sum("TotalAmount").cast("long").alias("revenue"), F.sum("Quantity").cast("long").alias("units")
    )
    w = Window.partitionBy("StoreID").orderBy(F.col("revenue").desc(), F.col("ProductID").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("StoreID", F.col("rank").cast("int"), "ProductID", "revenue",
                                                   "units")


def short_shelf_life(deliveries_silver: DataFrame, max_days: int = 7) -> DataFrame:
    """Validated deliveries that arrive with ``max_days`` or fewer days before expiry."""
    shipped = parse_strict_date(F.col("ShipmentDate"))
    expiry = parse_strict_date(F.col("ExpiryDate"))
    days = F.datediff(expiry, shipped)
    rows = deliveries_silver.select("StoreID", "ProductID", "QuantityShipped", "TotalCost",
                                    expiry.alias("ExpiryDate"), days.alias("_days"))
    return (
        rows.where(F.col("_days").between(0, max_days))
        .groupBy("StoreID", "ExpiryDate")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.sum("QuantityShipped").alias("quantity"),
            F.count_distinct("ProductID").cast("long").alias("products"),
            F.sum("TotalCost").alias("value"),
        )
    )


def running_stock_position(sales_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Daily deliveries minus sales per product and store, with the running position."""
    moves = deliveries_silver.select(
        "ProductID", "StoreID", parse_strict_date(F.col("ShipmentDate")).alias("day"),
        F.col("QuantityShipped").cast("double").alias("delivered"), F.lit(0.0).alias("sold"),
    ).where(F.col("day").isNotNull()).unionByName(
        sales_silver.select(
            "ProductID", "StoreID", F.col("TransactionDate").alias("day"), F.lit(0.0).alias("delivered"),
            F.col("Quantity").cast("double").alias("sold"),
        )
    )
    daily = moves.groupBy("ProductID", "StoreID", "day").agg(
        F.sum("delivered").alias("delivered"), F.sum("sold").alias("sold")
    ).withColumn("net", F.col("delivered") - F.col("sold"))
    w = Window.partitionBy("ProductID", "StoreID").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("position", F.sum("net").over(w))


def forecast_vs_actual(order_silver: DataFrame, sales_silver: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Each validated order line's forecast against units sold in the ``horizon_days`` from its order date.

    Actual units depend only on (product, store, order date), so they are
    computed once per distinct key: the key is spread over its days and
    equi-joined with daily sales, then joined back to the lines.
    """
    daily = sales_silver.groupBy("ProductID", "StoreID", F.col("TransactionDate").alias("day")).agg(
        F.sum("Quantity").alias("units")
    )
    keys = order_silver.select("ProductID", "StoreID", "OrderDate").distinct()
    spread = keys.select(
        "ProductID", "StoreID", "OrderDate",
        F.explode(F.sequence(F.col("OrderDate"), F.date_add("OrderDate", horizon_days - 1))).alias("day"),
    )
    actual = spread.join(daily, ["ProductID", "StoreID", "day"], "left").groupBy(
        "ProductID", "StoreID", "OrderDate"
    ).agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("actual_units"))
    lines = order_silver.join(actual, ["ProductID", "StoreID", "OrderDate"], "left")
    return lines.select(
        "OrderID", "ProductID", "StoreID", "OrderDate", "ForecastedDemand", "ForecastConfidence",
        F.coalesce(F.col("actual_units"), F.lit(0)).cast("long").alias("actual_units"),
        F.abs(F.col("ForecastedDemand").cast("long") - F.col("actual_units")).alias("abs_error"),
    )


def _matched_lines(order_silver: DataFrame, deliveries_silver: DataFrame, grace_days: int) -> DataFrame:
    """Order lines with the quantity delivered against them and the first matching shipment day.

    A delivery of the same product, store and supplier shipped from the order
    date up to ``grace_days`` after the expected date fulfils the line.
    Deliveries are first summed per day and matching is done once per
    distinct line key, then joined back to every line.
    """
    daily = (
        deliveries_silver.select(
            "ProductID", "StoreID", "SupplierID", parse_strict_date(F.col("ShipmentDate")).alias("shipped"),
            "QuantityShipped",
        )
        .where(F.col("shipped").isNotNull())
        .groupBy("ProductID", "StoreID", "SupplierID", "shipped")
        .agg(F.sum("QuantityShipped").alias("qty"))
    )
    key_cols = ["ProductID", "StoreID", "SupplierID", "OrderDate", "ExpectedDeliveryDate"]
    keys = order_silver.select(*key_cols).distinct()
    k, d = keys.alias("k"), daily.alias("d")
    matched = k.join(
        d,
        (F.col("k.ProductID") == F.col("d.ProductID")) & (F.col("k.StoreID") == F.col("d.StoreID"))
        & (F.col("k.SupplierID") == F.col("d.SupplierID")) & (F.col("d.shipped") >= F.col("k.OrderDate"))
        & (F.col("d.shipped") <= F.date_add(F.col("k.ExpectedDeliveryDate"), grace_days)),
        "left",
    ).groupBy(*[F.col(f"k.{c}").alias(c) for c in key_cols]).agg(
        F.coalesce(F.sum("d.qty"), F.lit(0.0)).alias("delivered"), F.min("d.shipped").alias("first_delivery")
    )
    lines = order_silver.join(matched, key_cols, "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(0.0))
    return lines.select(
        "OrderID", "ProductID", "StoreID", "SupplierID", "RecommendedQuantity", delivered.alias("delivered"),
        (delivered / F.col("RecommendedQuantity")).alias("fill_rate"), "first_delivery",
        F.datediff("first_delivery", "ExpectedDeliveryDate").cast("int").alias("days_late"),
    )


def order_delivery_match(order_silver: DataFrame, deliveries_silver: DataFrame, grace_days: int = 7) -> DataFrame:
    """Fill rate and lateness of each validated order line."""
    return _matched_lines(order_silver, deliveries_silver, grace_days).drop("SupplierID")


def supplier_delivery_performance(order_silver: DataFrame, deliveries_silver: DataFrame,
                                  price_diagnosis: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per supplier: how fully and how punctually its order lines were delivered, and its price accuracy.

    ``fill_rate`` caps each line at 1 before averaging; ``on_time_share`` is
    the share of matched lines first delivered by the expected date;
    ``price_match_share`` is the share of its sound deliveries at the
    current supplier price.
    """
    lines = _matched_lines(order_silver, deliveries_silver, grace_days)
    fulfil = lines.groupBy("SupplierID").agg(
        F.count(F.lit(1)).cast("long").alias("order_lines"),
        F.count("first_delivery").cast("long").alias("matched_lines"),
        F.avg(F.least(F.col("fill_rate"), F.lit(1.0))).alias("fill_rate"),
        F.try_divide(F.count_if(F.col("days_late") <= 0), F.count("first_delivery")).alias("on_time_share"),
        F.avg("days_late").alias("mean_days_late"),
    )
    prices = price_diagnosis.groupBy("SupplierID").agg(
        F.count(F.lit(1)).cast("long").alias("sound_deliveries"),
        (F.count_if(F.col("status") == "MATCH") / F.count(F.lit(1))).alias("price_match_share"),
    )
    return fulfil.join(prices, "SupplierID", "full").where(F.col("SupplierID").isNotNull())


def sales_price_vs_list(sales_silver: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each sold line's till price against the shelf price in force at the moment of sale."""
    lines = sales_silver.select(
        "TransactionID", "ProductID", "StoreID", "UnitPrice",
        parse_strict_timestamp_utc(F.col("TransactionDateTime")).alias("sale_time"),
    )
    joined = with_version_at(lines, price_history, ["ProductID", "StoreID"], F.col("sale_time"), {"SellingPrice": "list_price"})
    diff = F.col("UnitPrice").cast("double") - F.col("list_price")
    return joined.select("TransactionID", "ProductID", "StoreID", "sale_time", "UnitPrice", "list_price",
                         diff.alias("diff"), (diff == 0).alias("matches"))


def _basket_amount(json_text: Column) -> Column:
    """Sum of quantity x price over a basket's lines; NULL when no line has an amount."""
    amounts = F.filter(
        F.transform(parse_basket(json_text), lambda x: x["Quantity"].cast("long") * x["UnitPrice"].cast("long")),
        lambda a: a.isNotNull(),
    )
    return F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0).cast("long"), lambda acc, a: acc + a))


def resent_sales_baskets(raw_sales: DataFrame) -> DataFrame:
    """Till transactions delivered in more than one file, and what the resends add."""
    content = F.to_json(
        F.struct("TransactionDateTime", "StoreID", "ProductDetailsJson", "PaymentMethod"),
        {"ignoreNullFields": "false"},
    )
    order_key = F.struct("file_arrived_at", "source_file", "ProductDetailsJson")
    agg = (
        raw_sales.where(F.col("TransactionID").isNotNull())
        .groupBy("TransactionID")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min_by("source_file", F.struct("file_arrived_at", "source_file")).alias("first_file"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
            F.min_by("ProductDetailsJson", order_key).alias("_first_basket"),
        )
        .where(F.col("file_count") >= 2)
    )
    return agg.select(
        "TransactionID", F.col("file_count").cast("long"), F.col("row_count").cast("long"), "first_file",
        (F.col("_lo") == F.col("_hi")).alias("identical"),
        ((F.col("row_count") - 1) * _basket_amount(F.col("_first_basket"))).cast("long").alias("extra_amount"),
    )


def late_files(raw_sales: DataFrame, raw_deliveries: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per landed file of the three feeds: how late its rows are against the folder date."""
    feeds = [
        ("sales", "daily_sales", raw_sales, sale_date(F.col("TransactionDateTime"))),
        ("deliveries", "inbound_deliveries", raw_deliveries, parse_strict_date(F.col("ShipmentDate"))),
        ("orders", "supplier_orders", raw_orders, F.col("OrderDate")),
    ]
    parts = []
    for feed, folder, df, business_date in feeds:
        parts.append(df.select(
            F.lit(feed).alias("feed"), "source_file", folder_date(F.col("source_file"), folder).alias("folder_date"),
            "file_arrived_at", business_date.alias("bdate"),
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    lag = F.datediff(F.col("folder_date"), F.col("bdate"))
    return rows.groupBy("feed", "source_file").agg(
        F.max("folder_date").alias("folder_date"),
        F.max("file_arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("bdate").cast("long").alias("dated_rows"),
        F.count_if(F.col("bdate") < F.col("folder_date")).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min("bdate").alias("min_date"),
        F.max("bdate").alias("max_date"),
    )


def remark_emails(raw_deliveries: DataFrame) -> DataFrame:
    """Whether each delivery remark is a well-formed e-mail address."""
    return raw_deliveries.select("ReceiptID", "Remarks", is_valid_email(F.col("Remarks")).alias("is_email"))


