import pytest

from larder.plans import deliveries
from tests.helpers import ARRIVED, costs, products

RAW = ("ReceiptID string, ShipmentDate string, StoreID string, SupplierID string, ProductID string, "
       "ProductName string, QuantityShipped double, UnitOfMeasure string, UnitCost double, TotalCost double, "
       "ExpiryDate string, Remarks string, source_file string, file_arrived_at timestamp")
FILE = "/landing/inbound_deliveries/2025-01-05/d1.csv"


def row(rid="R1", day="2025-01-04", store="S1", sup="SUP1", pid="P1", qty=5.0, cost=1.0):
    return (rid, day, store, sup, pid, "file name", qty, "ea", cost, None if qty is None or cost is None else qty * cost,
            None, None, FILE, ARRIVED)


@pytest.fixture()
def run(spark):
    def _run(rows):
        bronze = deliveries.bronze(spark.createDataFrame(rows, RAW))
        cat = products(spark, ["P1", "P2", "P3"])
        cost = costs(spark, [("P1", "SUP1", 1.0), ("P2", "SUP2", 10.0), ("P3", "SUP3", 0.0),
                             ("X9", "SUP1", 4.0)])
        return (deliveries.silver(bronze, cat, cost).collect(),
                sorted(((r.ReceiptID, r.InvalidationType, r.Reason, r.ShipmentDateCategory)
                        for r in deliveries.quarantine(bronze, cat, cost).collect()),
                       key=lambda t: tuple("" if v is None else str(v) for v in t)))
    return _run


def test_matching_price_is_accepted_with_master_name(run):
    silver, q = run([row()])
    assert [(r.ProductName, r.UnitOfMeasure, r.CategoryID) for r in silver] == [("name P1", "EA", "C1")]
    assert q == []


def test_tolerance_is_checked_on_doubles(run):
    silver, q = run([row(rid="A", cost=1.01), row(rid="B", pid="P2", sup="SUP2", cost=10.01)])
    assert [r.ReceiptID for r in silver] == ["B"]
    assert q == [("A", "SUPPLIER_PRICE_MISMATCH", "Supplier price mismatch: Expected 1.0, Got 1.01", "2025-01-04")]


def test_other_supplier_is_in_neither_table(run):
    assert run([row(sup="SUP9")]) == ([], [])


def test_zero_cost_against_zero_price_is_accepted(run):
    silver, _ = run([row(pid="P3", sup="SUP3", cost=0.0)])
    assert len(silver) == 1


def test_missing_columns_and_quality(run):
    _, q = run([row(rid=None, cost=None), row(rid="R2", qty=0.0, cost=-1.0)])
    assert q == [(None, "MISSING_COLUMNS", "ReceiptID null; UnitCost null", "2025-01-04"),
                 ("R2", "QUALITY_VIOLATION", "QuantityShipped <=0; UnitCost <0", "2025-01-04")]


def test_unknown_product_with_mismatching_cost_fires_both(run):
    _, q = run([row(pid="X9", cost=5.0)])
    assert [r[1] for r in q] == ["PRODUCT_NOT_FOUND", "SUPPLIER_PRICE_MISMATCH"]


@pytest.mark.parametrize("day", ["-", None, ""])
def test_category_falls_back_to_folder_date(run, day):
    _, q = run([row(day=day, pid="X1")])
    assert q[-1][3] == "2025-01-05"


def test_dash_date_stays_in_valid_metrics(spark):
    bronze = deliveries.bronze(spark.createDataFrame([row(day="-")], RAW))
    cat, cost = products(spark, ["P1"]), costs(spark, [("P1", "SUP1", 1.0)])
    silver = deliveries.silver(bronze, cat, cost)
    m = deliveries.feed_metrics(silver, deliveries.quarantine(bronze, cat, cost)).collect()
    assert [(r.ShipmentDateCategory, r.ValidRecords) for r in m] == [("-", 1)]
