import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import orders
from larder.sources.feeds import ORDERS_SCHEMA, with_file_columns
from tests.helpers import ARRIVED, costs, products

D = dt.date(2025, 1, 10)
FILE = "/landing/supplier_orders/2025-01-10/o.parquet"


def item(pid="P1", sup="SUP1", store="S1", qty=10, cost=1.0, delivery=D + dt.timedelta(days=3)):
    return (1, pid, "file name", "C1", sup, store, "EA", (5, 2, 3), 12, 0.9, qty, cost,
            None if cost is None or qty is None else cost * qty, delivery, "HIGH", (1.0, 0.1, 1.0))


def order(oid, items, day=D):
    return (oid, dt.datetime(2025, 1, 10, 6), day, ("v1", "m", D, 0.8), items, (len(items or []), 0.0, 0, 0),
            FILE, ARRIVED)


@pytest.fixture()
def run(spark):
    def _run(rows, limits=(("P1", "S1", 10),)):
        raw = spark.createDataFrame(rows, with_file_columns(ORDERS_SCHEMA))
        bronze = orders.bronze(raw)
        cat = products(spark, ["P1", "P2"])
        cost = costs(spark, [("P1", "SUP1", 1.0), ("P2", "SUP2", 0.0)])
        lim = orders.safety_limits(spark.createDataFrame(list(limits), "ProductID string, StoreID string, "
                                                                         "ThresholdQuantity int"))
        silver = orders.silver(bronze, cat, cost, lim).collect()
        q = sorted((r.OrderID, r.InvalidationType) for r in orders.quarantine(bronze, cat, cost, lim).collect())
        return silver, q
    return _run


def test_three_times_the_limit_is_the_cap(run):
    silver, q = run([order("O1", [item(qty=30)]), order("O2", [item(qty=31)])])
    assert [r.OrderID for r in silver] == ["O1"]
    assert q == [("O2", "EXCEEDS_THRESHOLD")]


def test_no_limit_and_duplicate_limits_accept_any_quantity(run):
    silver, _ = run([order("O1", [item(store="S2", qty=900)]), order("O2", [item(qty=900)])],
                    limits=(("P1", "S1", 10), ("P1", "S1", 12)))
    assert sorted(r.OrderID for r in silver) == ["O1", "O2"]


def test_delivery_on_the_order_date_is_accepted(run):
    silver, _ = run([order("O1", [item(delivery=D)])])
    assert len(silver) == 1


def test_missing_and_empty_items(run):
    silver, q = run([order("O1", None), order("O2", [])])
    assert silver == [] and q == [("O1", "MISSING_ITEMS")]


def test_line_rules(run):
    rows = [
        order("R10", [item(pid="-")]),
        order("R11", [item(qty=0)]),
        order("R12", [item(delivery=D - dt.timedelta(days=1))]),
        order("R13", [item(pid="X1")]),
        order("R14", [item(sup="SUP9")]),
        order("R15", [item(cost=1.5)]),
        order("R16", [item(cost=-1.0)]),
    ]
    _, q = run(rows)
    assert q == [("R10", "MISSING_COLUMNS"), ("R11", "INVALID_QUANTITY"), ("R12", "PAST_DELIVERY_DATE"),
                 ("R13", "PRODUCT_NOT_FOUND"), ("R14", "SUPPLIER_NOT_FOUND"), ("R15", "PRICE_MISMATCH"),
                 ("R16", "NEGATIVE_UNIT_PRICE"), ("R16", "PRICE_MISMATCH")]


def test_zero_cost_matching_price_is_in_neither_table(run):
    assert run([order("O1", [item(pid="P2", sup="SUP2", cost=0.0)])]) == ([], [])


def test_null_delivery_date_is_in_neither_table(run):
    assert run([order("O1", [item(delivery=None)])]) == ([], [])


def test_costs_are_rounded_after_the_checks(run, spark):
    silver, _ = run([order("O1", [item(cost=1.005, qty=3)])])
    assert silver[0].UnitCost == 1.01 and silver[0].SupplierPrice == 1.0


def test_order_lines_and_summary_check(spark):
    rows = [order("O1", [item(), item(pid="P2")]), order("O2", None), order("O3", [])]
    raw = spark.createDataFrame(rows, with_file_columns(ORDERS_SCHEMA))
    bronze = orders.bronze(raw)
    assert orders.lines(bronze).count() == 2
    checks = {r.OrderID: (r.line_count, r.consistent) for r in orders.summary_check(bronze).collect()}
    assert checks == {"O1": (2, False), "O3": (0, True)}
    assert orders.lines(bronze).where(F.col("StoreInventory.CurrentStock") == 5).count() == 2


def test_large_limits_do_not_overflow(spark):
    lines = spark.createDataFrame([("O1", "P1", "S1", 5)], "OrderID string, ProductID string, StoreID string, RecommendedQuantity int")
    limits = spark.createDataFrame([("P1", "S1", 2_000_000_000)], "ProductID string, StoreID string, ThresholdQuantity int")
    row = orders.threshold_check(lines, limits).first()
    assert row.within and row.cap is None
