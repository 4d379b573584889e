"""Demand forecasting, replenishment proposals and stock-out risk.

These reports work on daily units per (product, store): validated sales
summed per day, with days without sales filled as 0 by spreading each pair
over its calendar days (a per-row sequence, never a cross join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import parse_strict_date


def daily_units(sales_silver: DataFrame) -> DataFrame:
    return sales_silver.groupBy("ProductID", "StoreID", F.col("TransactionDate").alias("day")).agg(
        F.sum("Quantity").cast("double").alias("units"))


def _spread(pairs: DataFrame, start: Column, end: Column) -> DataFrame:
    return pairs.select("*", F.explode(F.sequence(start, end)).alias("day"))


def forecast_demand(sales_silver: DataFrame, cutoff: dt.date = dt.date(2025, 3, 18), horizon_days: int = 14,
                    min_history_days: int = 20, window_days: int = 28) -> DataFrame:
    """Daily unit forecasts per product and store for ``horizon_days`` from ``cutoff``.

    Fitted only on days before ``cutoff``.  The level of each pair is the
    median of its daily units (zeros included) over the last ``window_days``
    days: the constant that minimises absolute error, and robust to the
    occasional absurd till quantity that drags a mean far off.  Pairs need
    sales on at least ``min_history_days`` days before the cutoff.
    """
    cut = F.lit(cutoff)
    daily = daily_units(sales_silver).where(F.col("day") < cut)
    pairs = daily.groupBy("ProductID", "StoreID").agg(F.count(F.lit(1)).alias("_days")).where(
        F.col("_days") >= min_history_days).select("ProductID", "StoreID")
    recent = _spread(pairs, F.date_sub(cut, window_days), F.date_sub(cut, 1)).join(
        daily, ["ProductID", "StoreID", "day"], "left").fillna(0.0, ["units"])
    level = recent.groupBy("ProductID", "StoreID").agg(
        F.percentile_approx("units", 0.5, 10000).cast("double").alias("level"))
    horizon = _spread(level, cut, F.date_add(cut, horizon_days - 1))
    return horizon.select("ProductID", "StoreID", "day",
                          F.greatest(F.col("level"), F.lit(0.0)).alias("predicted_units"))


def _demand(day: Column, units: Column, as_of: dt.date, window_days: int) -> list[Column]:
    """Aggregates over daily units: expected units a day (``daily``) and their standard deviation (``sd``).

    A day sells with the frequency of the last ``window_days`` days, and then
    the median of the days with sales.  So a product that sells every third day
    has a demand, and an absurd till quantity doesn't move it.
    """
    recent = F.when((day <= F.lit(as_of)) & (day > F.date_sub(F.lit(as_of), window_days)) & (units > 0), units.cast("double"))
    q, often = F.percentile_approx(recent, [0.16, 0.5, 0.84], 1000), F.count(recent) / window_days
    squares = often * (F.pow(q[1], F.lit(2)) + F.pow((q[2] - q[0]) / 2, F.lit(2)))
    return [F.coalesce(often * q[1], F.lit(0.0)).alias("daily"),
            F.coalesce(F.sqrt(F.greatest(squares - F.pow(often * q[1], F.lit(2)), F.lit(0.0))), F.lit(0.0)).alias("sd")]


def _movements(sales: DataFrame, deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """Units sold and received per product, store and day up to ``as_of``."""
    received = deliveries.groupBy("ProductID", "StoreID", parse_strict_date(F.col("ShipmentDate")).alias("day")).agg(
        F.sum("QuantityShipped").cast("double").alias("received"))
    return daily_units(sales).withColumnRenamed("units", "sold").unionByName(received, allowMissingColumns=True).where(
        F.col("day") <= F.lit(as_of)).fillna(0.0, ["sold", "received"])


def recommend_orders(sales_silver: DataFrame, deliveries_silver: DataFrame, limits: DataFrame, costs: DataFrame,
                     as_of: dt.date = dt.date(2025, 3, 17), lead_days: int = 7, review_days: int = 7,
                     cap_factor: int = 3, window_days: int = 28) -> DataFrame:
    """Supplier order lines that bring every selling product and store back to its target stock.

    Expected demand covers the lead time plus the review period; the target
    adds the store's safety limit.  The quantity is the shortfall against the
    units delivered and not yet sold, rounded up and capped at ``cap_factor``
    times the limit so that the order checks accept it.  Supplier and cost are
    the product's current ones; a product without a supplier can't be ordered.
    """
    moves = _movements(sales_silver, deliveries_silver, as_of)
    stock = F.greatest(F.sum("received") - F.sum("sold"), F.lit(0.0)).alias("stock")
    pairs = moves.groupBy("ProductID", "StoreID").agg(stock, *_demand(F.col("day"), F.col("sold"), as_of, window_days)).where("daily > 0")
    df = pairs.join(costs.select("ProductID", "SupplierID", "SupplierPrice"), "ProductID").join(
        limits, ["ProductID", "StoreID"], "left")
    demand, stock = F.col("daily") * (lead_days + review_days), F.col("stock")
    safety = F.coalesce(F.col("ThresholdQuantity").cast("double"), F.lit(0.0))
    shortfall = F.ceil(F.round(demand + safety - stock, 6)).cast("long")
    quantity = F.least(shortfall, F.col("ThresholdQuantity").cast("long") * cap_factor)
    priority = (F.when(stock <= 0, F.lit("HIGH"))
                .when(stock < safety + demand / 2, F.lit("MEDIUM")).otherwise(F.lit("LOW")))
    return df.select(
        F.lit(as_of).alias("OrderDate"), "ProductID", "StoreID", "SupplierID",
        F.date_add(F.lit(as_of), lead_days).alias("ExpectedDeliveryDate"),
        F.round(demand, 2).alias("ForecastedDemand"), stock.alias("CurrentStock"),
        F.col("ThresholdQuantity").alias("SafetyStock"), quantity.alias("RecommendedQuantity"),
        F.col("SupplierPrice").alias("UnitCost"), (quantity * F.col("SupplierPrice")).alias("TotalCost"),
        priority.alias("Priority"),
    ).where(F.col("RecommendedQuantity") > 0)


def _normal_cdf(z: Column) -> Column:
    """Logistic approximation of the standard normal distribution function (error below 0.01)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-1.702 * z))


def stockout_risk(sales: DataFrame, deliveries: DataFrame, order_lines: DataFrame,
                  as_of: dt.date = dt.date(2025, 3, 17), window_days: int = 28) -> DataFrame:
    """Risk that each selling product and store runs out before its next delivery.

    The position is the stock that the latest order up to ``as_of`` states,
    plus deliveries and less sales since then; without such an order it is all
    deliveries less all sales.  The next delivery is the earliest expected one
    of an order placed by ``as_of``, else it comes after the pair's mean gap
    between deliveries.  Risk is the chance that demand until then exceeds the
    position.
    """
    cut, pair = F.lit(as_of), ["ProductID", "StoreID"]
    placed = order_lines.where(F.col("OrderDate") <= cut)
    counted = F.when(F.col("StoreInventory.CurrentStock") >= 0, F.struct("OrderDate", "GeneratedDateTime", F.col("StoreInventory.CurrentStock").alias("stock")))
    known = placed.groupBy(*pair).agg(
        F.max(counted).alias("counted"),
        F.min(F.when(F.col("ExpectedDeliveryDate") > cut, F.col("ExpectedDeliveryDate"))).alias("next_delivery"))
    since = F.col("counted").isNull() | (F.col("day") > F.col("counted.OrderDate"))
    came = F.when(F.col("received") > 0, F.col("day"))
    df = _movements(sales, deliveries, as_of).join(known, pair, "left").groupBy(*pair).agg(
        (F.coalesce(F.max("counted.stock"), F.lit(0)) + F.sum(F.when(since, F.col("received") - F.col("sold")).otherwise(0.0))).alias("stock"),
        F.max("next_delivery").alias("next_delivery"),
        (F.datediff(F.max(came), F.min(came)) / F.nullif(F.count_distinct(came) - 1, F.lit(0))).alias("gap"),
        F.sum("sold").alias("sold"), *_demand(F.col("day"), F.col("sold"), as_of, window_days)).where(
            "sold > 0 and ProductID is not null and StoreID is not null")
    days = F.greatest(F.coalesce(F.datediff("next_delivery", cut), F.ceil("gap"), F.lit(7)), F.lit(1))
    stock = F.col("stock")
    risk = F.when(stock <= 0, F.lit(1.0)).otherwise(
        _normal_cdf((F.col("daily") * days - stock) / F.greatest(F.col("sd") * F.sqrt(days), F.lit(1e-6))))
    return df.select(
        *pair, cut.alias("as_of"), stock.alias("position"),
        F.col("daily").alias("daily_demand"), days.cast("int").alias("days_to_delivery"),
        "next_delivery", F.round(risk, 4).alias("stockout_risk"),
        F.when(risk >= 0.5, F.lit("HIGH")).when(risk >= 0.2, F.lit("MEDIUM")).otherwise(F.lit("LOW")).alias("band"),
    )
