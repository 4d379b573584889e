"""Laws and accuracy bounds of the reports over the sf0.01 tables."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_gold_totals_equal_silver(spark, tables):
    silver = jobs.sales_silver(spark, tables).agg(F.sum("TotalAmount")).first()[0]
    gold = jobs.sales_gold_daily(spark, tables).agg(F.sum("TotalAmount")).first()[0]
    assert silver == gold
    d_silver = jobs.deliveries_silver(spark, tables).agg(F.sum("QuantityShipped")).first()[0]
    d_gold = jobs.deliveries_gold_daily(spark, tables).agg(F.sum("DeliveredQuantity")).first()[0]
    assert d_silver == pytest.approx(d_gold)


def test_expectations_hold_on_silver(spark, tables):
    for job in (jobs.sales_expectation_counts, jobs.deliveries_expectation_counts):
        assert {r.failed for r in job(spark, tables).collect()} == {0}
    failed = {r.expectation: r.failed for r in jobs.orders_expectation_counts(spark, tables).collect()}
    assert set(failed) == {"valid_order_id", "valid_store", "valid_product", "valid_supplier",
                           "valid_expected_delivery", "valid_generated_datetime", "valid_quantity",
                           "valid_unit_cost", "valid_forecast_confidence"}


def test_distinct_products_within_bound(spark, tables):
    approx = jobs.store_daily_distinct_products_approx(spark, tables)
    exact = jobs.sales_silver(spark, tables).groupBy("TransactionDate", "StoreID").agg(
        F.count_distinct("ProductID").alias("exact"))
    for r in approx.join(exact, ["TransactionDate", "StoreID"]).collect():
        assert abs(r.distinct_products - r.exact) <= math.ceil(0.05 * r.exact)
        if r.exact <= 10:
            assert r.distinct_products == r.exact


def test_basket_quantiles_are_real_values_of_the_right_rank(spark, tables):
    quantiles = {r.StoreID: r for r in jobs.basket_value_quantiles_approx(spark, tables).collect()}
    values = jobs.sales_silver(spark, tables).distinct().groupBy("StoreID", "TransactionID").agg(
        F.sum("TotalAmount").alias("v")).groupBy("StoreID").agg(F.sort_array(F.collect_list("v")).alias("vs"))
    for r in values.collect():
        vs, n = r.vs, len(r.vs)
        q = quantiles[r.StoreID]
        assert q.baskets == n
        for p, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(rank - p * n) <= tol + 1 for rank in ranks)


def test_forecast_beats_recent_mean(spark, tables):
    fc = jobs.demand_forecast(spark, tables)
    silver = jobs.sales_silver(spark, tables)
    daily = silver.groupBy("ProductID", "StoreID", F.col("TransactionDate").alias("day")).agg(
        F.sum("Quantity").alias("u"))
    pairs = fc.select("ProductID", "StoreID").distinct()
    window = pairs.select("*", F.explode(F.sequence(F.lit(dt.date(2025, 2, 18)), F.lit(dt.date(2025, 3, 17))))
                          .alias("day")).join(daily, ["ProductID", "StoreID", "day"], "left").fillna(0, ["u"])
    base = window.groupBy("ProductID", "StoreID").agg(F.avg("u").alias("base"))
    scored = fc.join(daily, ["ProductID", "StoreID", "day"], "left").fillna(0, ["u"]).join(
        base, ["ProductID", "StoreID"])
    r = scored.agg(F.avg(F.abs(F.col("u") - F.col("predicted_units"))).alias("model"),
                   F.avg(F.abs(F.col("u") - F.col("base"))).alias("base"), F.min("predicted_units").alias("lo"),
                   F.count(F.lit(1)).alias("n")).first()
    assert r.n > 0 and r.lo >= 0
    assert r.model <= 0.95 * r.base


def test_profit_all_days_equals_single_day(spark, tables):
    day = "2025-02-28"
    one = jobs.daily_profit(spark, tables, day).drop("ingestion_timestamp")
    every = jobs.daily_profit_all_days(spark, tables).where(F.col("load_date") == day).drop("ingestion_timestamp")
    assert one.exceptAll(every).count() == 0 and every.exceptAll(one).count() == 0


def test_top_products_ranks_and_payment_shares(spark, tables):
    top = jobs.top_products_per_store(spark, tables)
    per_store = top.groupBy("StoreID").agg(F.max("rank").alias("k"), F.count(F.lit(1)).alias("n"))
    assert per_store.where((F.col("k") != F.col("n")) | (F.col("k") > 10)).count() == 0
    w = Window.partitionBy("StoreID").orderBy("rank")
    ordered = top.withColumn("prev", F.lag("revenue").over(w)).where(F.col("prev") < F.col("revenue"))
    assert ordered.count() == 0
    shares = jobs.payment_method_mix(spark, tables).groupBy("TransactionDate", "StoreID").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_catalog_is_open_history(spark, tables):
    cat = jobs.current_product_catalog(spark, tables)
    hist = jobs.product_master_history(spark, tables).where(F.col("__END_AT").isNull()).drop("__END_AT")
    assert cat.exceptAll(hist).count() == 0 and hist.exceptAll(cat).count() == 0
    assert cat.groupBy("ProductID").count().where(F.col("count") > 1).count() == 0


def test_as_of_returns_one_version_per_product(spark, tables):
    got = jobs.products_as_of_date(spark, tables, "2025-02-15")
    assert got.groupBy("ProductID").count().where(F.col("count") > 1).count() == 0
    assert got.where((F.col("__START_AT") > F.lit(dt.date(2025, 2, 15)))
                     | (F.col("__END_AT") <= F.lit(dt.date(2025, 2, 15)))).count() == 0


def test_running_position_is_cumulative(spark, tables):
    pos = jobs.running_stock_position(spark, tables)
    w = Window.partitionBy("ProductID", "StoreID").orderBy("day")
    check = pos.withColumn("expected", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert check.where(F.abs(F.col("expected") - F.col("position")) > 1e-6).count() == 0


@pytest.mark.parametrize("feed", ["sales", "deliveries", "orders"])
def test_one_pass_metrics_equal_silver_and_quarantine_counts(spark, tables, feed, data_root):
    from larder.plans import deliveries, orders, sales

    for folder in (tables, os.path.join(data_root, "odd")):
        if feed == "sales":
            two = sales.feed_metrics(jobs.sales_silver_of(spark, folder), jobs.sales_quarantine_of(spark, folder))
        elif feed == "deliveries":
            two = deliveries.feed_metrics(jobs.deliveries_silver_of(spark, folder),
                                          jobs.deliveries_quarantine_of(spark, folder))
        else:
            two = orders.feed_metrics(jobs.orders_silver_of(spark, folder), jobs.orders_quarantine_of(spark, folder))
        one = getattr(jobs, f"{feed}_feed_metrics")(spark, folder)
        cols = [c for c in two.columns if c != "MetricsGeneratedAt"]
        assert sorted(map(tuple, one.select(*cols).collect())) == sorted(map(tuple, two.select(*cols).collect()))
