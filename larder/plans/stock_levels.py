"""Stock levels per product and store, counted on from the levels that orders state.

An order states how much of a product its store holds at the start of the order's
day.  From there deliveries add to the level and sales take from it, until the next
order states a level anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from larder.functions.columns import parse_strict_date
from larder.plans.deliveries import sound

_PAIR = ["ProductID", "StoreID"]


def _by_day(*keys: str) -> WindowSpec:
    return Window.partitionBy(*_PAIR, *keys).orderBy("day")


def stated_stock(order_lines: DataFrame) -> DataFrame:
    """(ProductID, StoreID, day, stated): one stock level per pair and order day.

    Of several, the one generated last counts, then the lowest.
    """
    stock = F.col("StoreInventory.CurrentStock")
    latest = F.max_by(stock, F.struct("GeneratedDateTime", -stock.cast("long")))
    return order_lines.where(stock.isNotNull() & F.col("ProductID").isNotNull() & F.col("StoreID").isNotNull()
                             & F.col("OrderDate").isNotNull()).groupBy(*_PAIR, F.col("OrderDate").alias("day")).agg(latest.alias("stated"))


def _days(order_lines: DataFrame, deliveries_bronze: DataFrame, sales_silver: DataFrame) -> DataFrame:
    """One row per pair and day with a stated level or a movement, from the first stated level on.

    ``since`` is the day of the level that the row counts on from.  All inputs are
    summed by day before they meet, so a pair has at most a row for each day.
    """
    shipped = parse_strict_date(F.col("ShipmentDate"))
    came = deliveries_bronze.where(sound() & shipped.isNotNull()).groupBy(*_PAIR, shipped.alias("day")).agg(
        F.sum("QuantityShipped").alias("delivered"))
    went = sales_silver.groupBy(*_PAIR, F.col("TransactionDate").alias("day")).agg(F.sum("Quantity").cast("double").alias("sold"))
    rows = stated_stock(order_lines).unionByName(came, allowMissingColumns=True).unionByName(went, allowMissingColumns=True)
    days = rows.groupBy(*_PAIR, "day").agg(
        F.max("stated").alias("stated"), F.coalesce(F.sum("delivered"), F.lit(0.0)).alias("delivered"),
        F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sold"))
    since = F.last(F.when(F.col("stated").isNotNull(), F.col("day")), ignorenulls=True).over(_by_day())
    return days.withColumn("since", since).where(F.col("since").isNotNull())


def low_stock_periods(order_lines: DataFrame, deliveries_bronze: DataFrame, sales_silver: DataFrame, limits: DataFrame) -> DataFrame:
    """Every period in which a store ended its days with less of a product than its safety limit.

    Only days with a stated level or a movement are looked at.  ``recovered_on`` is
    the first such day after the period, NULL while stock is still low.
    """
    days = _days(order_lines, deliveries_bronze, sales_silver).join(limits, _PAIR)
    counted = _by_day("since")
    level = F.first("stated").over(counted) + F.sum(F.col("delivered") - F.col("sold")).over(counted)
    levels = days.withColumn("level", level).withColumn("low", F.col("level") < F.col("ThresholdQuantity"))
    # the days of one period share the day on which it ends
    ahead = _by_day().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ends = F.first(F.when(~F.col("low"), F.col("day")), ignorenulls=True).over(ahead)
    return levels.withColumn("recovered_on", ends).where("low").groupBy(*_PAIR, "ThresholdQuantity", "recovered_on").agg(
        F.min("day").alias("first_day"), F.min("level").alias("lowest_level")).select(
        *_PAIR, "ThresholdQuantity", "first_day", "recovered_on", "lowest_level")


def stock_count_variance(order_lines: DataFrame, deliveries_bronze: DataFrame, sales_silver: DataFrame) -> DataFrame:
    """Each stated stock level against what the one before it, deliveries and sales imply.

    A negative variance means that goods are missing.
    """
    counts = _days(order_lines, deliveries_bronze, sales_silver).groupBy(*_PAIR, F.col("since").alias("day")).agg(
        F.max(F.when(F.col("day") == F.col("since"), F.col("stated"))).alias("stated"),
        F.sum("delivered").alias("delivered"), F.sum("sold").alias("sold"))
    before = lambda c: F.lag(c).over(_by_day())
    both = counts.select(
        *_PAIR, before("day").alias("from_day"), F.col("day").alias("to_day"), before("stated").alias("stock_before"),
        F.col("stated").alias("stock_now"), before("delivered").alias("delivered"), before("sold").alias("sold"))
    return both.where(F.col("from_day").isNotNull()).withColumn(
        "variance", F.col("stock_now") - (F.col("stock_before") + F.col("delivered") - F.col("sold")))
