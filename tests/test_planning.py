import datetime as dt

from pyspark.sql import functions as F

from larder.plans import layout, planning
from larder.sources.tables import clustered_write
from tests.helpers import costs

SALES = "ProductID string, StoreID string, TransactionDate date, Quantity int, LoadTimestamp timestamp"
DELIVERIES = ("ProductID string, StoreID string, SupplierID string, ShipmentDate string, QuantityShipped double, "
              "LoadTimestamp timestamp")
AS_OF = dt.date(2025, 3, 17)
T = dt.datetime(2025, 3, 1)


def history(spark, daily_units, delivered, days=40):
    sales = [("P1", "S1", AS_OF - dt.timedelta(days=i), daily_units, T) for i in range(days)]
    deliveries = [("P1", "S1", "SUP1", (AS_OF - dt.timedelta(days=30)).isoformat(), float(delivered), T),
                  ("P1", "S1", "SUP2", (AS_OF - dt.timedelta(days=10)).isoformat(), 0.5, T + dt.timedelta(days=1))]
    return spark.createDataFrame(sales, SALES), spark.createDataFrame(deliveries, DELIVERIES)


def test_forecast_is_the_recent_median_and_only_uses_the_past(spark):
    sales, _ = history(spark, 4, 0)
    future = spark.createDataFrame([("P1", "S1", AS_OF + dt.timedelta(days=3), 999, T)], SALES)
    fc = planning.forecast_demand(sales.unionByName(future), AS_OF + dt.timedelta(days=1), 14).collect()
    assert len(fc) == 14 and {r.predicted_units for r in fc} == {4.0}


def test_recommended_quantity_covers_demand_and_respects_the_cap(spark):
    sales, deliveries = history(spark, 10, 100)
    limits = spark.createDataFrame([("P1", "S1", 5)], "ProductID string, StoreID string, ThresholdQuantity int")
    current = costs(spark, [("P1", "SUP3", 2.5)])
    (r,) = planning.recommend_orders(sales, deliveries, limits, current, AS_OF).collect()
    assert (r.SupplierID, r.RecommendedQuantity, r.TotalCost, r.Priority) == ("SUP3", 15, 37.5, "HIGH")
    (r,) = planning.recommend_orders(sales, deliveries, limits.where(F.lit(False)), current, AS_OF).collect()
    assert r.RecommendedQuantity == 140


def test_a_product_that_sells_every_third_day_is_ordered(spark):
    rows = [("P1", "S1", AS_OF - dt.timedelta(days=i), 6, T) for i in range(0, 27, 3)]
    _, deliveries = history(spark, 1, 1)
    limits = spark.createDataFrame([], "ProductID string, StoreID string, ThresholdQuantity int")
    (r,) = planning.recommend_orders(spark.createDataFrame(rows, SALES), deliveries, limits, costs(spark, [("P1", "SUP1", 1.0)]), AS_OF).collect()
    assert r.RecommendedQuantity == 27  # 9 of 28 days sell 6 units


def test_stockout_risk_starts_from_the_stock_that_orders_state(spark):
    lines = ("ProductID string, StoreID string, OrderDate date, GeneratedDateTime timestamp, ExpectedDeliveryDate date, "
             "StoreInventory struct<CurrentStock: int>")
    order = lambda days, stock, due=2: ("P1", "S1", AS_OF - dt.timedelta(days=days), T, AS_OF + dt.timedelta(days=due), (stock,))
    sales, deliveries = history(spark, 3, 10)

    def risk(*orders):
        (r,) = planning.stockout_risk(sales, deliveries, spark.createDataFrame(list(orders), lines), AS_OF).collect()
        return r

    r = risk(order(4, 100), order(9, 1), order(-1, 0))
    assert (r.position, r.days_to_delivery, r.stockout_risk, r.band) == (88.0, 2, 0.0, "LOW")
    assert risk(order(4, 12)).band == "HIGH"
    r = risk()
    assert r.position == 10.5 - 120 and r.stockout_risk == 1.0 and r.days_to_delivery == 20


def test_clustered_files_cover_ordered_key_ranges(spark, scratch_dir):
    rows = [(f"P{p:03d}", f"S{s:02d}", i) for p in range(60) for s in range(5) for i in range(2)]
    df = spark.createDataFrame([*rows, (None, None, None)], "ProductID string, StoreID string, n int")
    clustered_write(df, f"{scratch_dir}/table", layout.CLUSTER_KEYS)
    stored = spark.read.parquet(f"{scratch_dir}/table")
    assert sorted(map(str, stored.collect())) == sorted(map(str, df.collect()))
    report = sorted(layout.layout_report("sales", stored).collect(), key=lambda r: (r.max_ProductID, r.max_StoreID))
    assert sum(r.rows for r in report) == len(rows) + 1
    for a, b in zip(report, report[1:]):
        assert (a.max_ProductID, a.max_StoreID) <= (b.min_ProductID, b.min_StoreID)
