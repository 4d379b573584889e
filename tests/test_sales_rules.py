import datetime as dt

import pytest

from larder.plans import sales
from tests.helpers import ARRIVED, products

RAW = ("TransactionID string, TransactionDateTime string, StoreID string, ProductDetailsJson string, "
       "PaymentMethod string, source_file string, file_arrived_at timestamp")
FILE = "/landing/daily_sales/2025-01-02/pos_1.csv"
OK_TIME = "2025-01-01 10:00:00"


def line(pid, q, p):
    q = "null" if q is None else q
    p = "null" if p is None else p
    pid = "null" if pid is None else f'"{pid}"'
    return f'{{"ProductID": {pid}, "Quantity": {q}, "UnitPrice": {p}}}'


def raw(spark, rows):
    return spark.createDataFrame([(*r, FILE, ARRIVED) for r in rows], RAW)


@pytest.fixture()
def run(spark):
    def _run(rows):
        bronze = sales.bronze(raw(spark, rows))
        cat = products(spark, ["P1", "P2"])
        return sales.silver(bronze, cat).collect(), sales.quarantine(bronze, cat).collect()
    return _run


def rules(q):
    return sorted((r.TransactionID, r.InvalidationType, r.Reason) for r in q)


def test_good_basket_goes_to_silver_with_master_attributes(run):
    silver, q = run([("T1", OK_TIME, "S1", f"[{line('P1', 2, 3)}, {line('P2', 1, 5)}]", "CARD")])
    assert sorted((r.ProductID, r.TotalAmount, r.ProductName) for r in silver) == [
        ("P1", 6, "name P1"), ("P2", 5, "name P2")]
    assert q == []
    assert str(silver[0].ProcessingDate) == "2025-01-02"
    assert silver[0].LoadTimestamp == ARRIVED


def test_empty_basket_is_in_neither_table(run):
    silver, q = run([("T1", OK_TIME, "S1", "[]", "CARD")])
    assert silver == [] and q == []


@pytest.mark.parametrize("text", ["{bad", "", "[1,2]", '[{"ProductID": "P1"', None])
def test_unparsable_basket_fires_parse_error_once(run, text):
    silver, q = run([("T1", OK_TIME, "S1", text, "CARD")])
    assert silver == []
    assert rules(q) == [("T1", "JSON_PARSE_ERROR", "JSON parse failed")]
    assert q[0].ProductID is None and q[0].TransactionDateCategory == "2025-01-01"


def test_null_element_fires_product_and_quality_rules(run):
    _, q = run([("T1", OK_TIME, "S1", "[null]", "CARD")])
    assert rules(q) == [("T1", "PRODUCT_NOT_FOUND", "Product not found"),
                        ("T1", "QUALITY_VIOLATION", "ProductID null; Quantity null; UnitPrice null")]
    quality = [r for r in q if r.InvalidationType == "QUALITY_VIOLATION"][0]
    assert quality.TransactionDateCategory is None


def test_fractional_price_is_null_and_only_that_line_fails(run):
    silver, q = run([("T1", OK_TIME, "S1", f'[{line("P1", 2, 2.5)}, {line("P2", 1, 5)}]', "CARD")])
    assert [r.ProductID for r in silver] == ["P2"]
    assert rules(q) == [("T1", "QUALITY_VIOLATION", "UnitPrice null")]


def test_null_payment_is_in_silver_and_quarantine(run):
    silver, q = run([("T1", OK_TIME, "S1", f"[{line('P1', 1, 1)}]", None)])
    assert len(silver) == 1
    assert rules(q) == [("T1", "MISSING_COLUMNS", "PaymentMethod is null")]


def test_large_amount_does_not_overflow(run):
    silver, _ = run([("T1", OK_TIME, "S1", f"[{line('P1', 100000, 100000)}]", "CARD")])
    assert silver[0].TotalAmount == 10_000_000_000


def test_unknown_and_empty_products(run):
    _, q = run([("T1", OK_TIME, "S1", f"[{line('X1', 1, 1)}, {line('', 1, 1)}]", "CARD")])
    assert rules(q) == [("T1", "PRODUCT_NOT_FOUND", "Product not found"),
                        ("T1", "PRODUCT_NOT_FOUND", "Product not found"),
                        ("T1", "QUALITY_VIOLATION", "ProductID null")]


@pytest.mark.parametrize("time", ["-", "2025-01-01", "2025-02-30 10:00:00"])
def test_unparsable_time_is_in_neither_table(run, time):
    silver, q = run([("T1", time, "S1", f"[{line('P1', 1, 1)}]", "CARD")])
    assert silver == [] and q == []


def test_missing_columns_fire_once_per_record(run):
    silver, q = run([(None, OK_TIME, None, f"[{line('P1', 1, 1)}, {line('P2', 0, 1)}]", "CARD")])
    assert silver == []
    assert rules(q) == [(None, "MISSING_COLUMNS", "TransactionID null; StoreID is null"),
                        (None, "QUALITY_VIOLATION", "Quantity <=0")]


def test_gold_metrics_and_expectations(spark):
    rows = [("T1", OK_TIME, "S1", f"[{line('P1', 2, 3)}, {line('P1', 1, 3)}]", "CARD"),
            ("T2", OK_TIME, "S1", "{bad", "CARD")]
    bronze = sales.bronze(raw(spark, rows))
    cat = products(spark, ["P1"])
    silver = sales.silver(bronze, cat)
    gold = sales.gold(silver).collect()
    assert [(g.TotalQuantity, g.TotalAmount) for g in gold] == [(3, 9)]
    metrics = sales.feed_metrics(silver, sales.quarantine(bronze, cat)).collect()
    assert [(m.TransactionDateCategory, m.ValidRecords, m.InvalidRecords, m.SuccessRate) for m in metrics] == [
        ("2025-01-01", 2, 1, 66.67)]
    counts = {r.expectation: (r.passed, r.failed) for r in sales.expectation_counts(silver).collect()}
    assert counts == {"valid_product": (2, 0), "valid_quantity": (2, 0), "valid_price": (2, 0)}
    summary = sales.invalid_summary(sales.quarantine(bronze, cat)).collect()
    assert [(s.InvalidCount, s.AffectedFiles, s.FirstSeen) for s in summary] == [(1, 1, ARRIVED)]


def test_parse_outcomes(spark):
    rows = [("T1", OK_TIME, "S1", None, "CARD"), ("T2", OK_TIME, "S1", "{bad", "CARD"),
            ("T3", OK_TIME, "S1", "[]", "CARD"), ("T4", OK_TIME, "S1", f"[{line('P1', 1, 2.5)}, null]", "CARD")]
    got = {r.TransactionID: (r.outcome, r.line_count, r.bad_field_lines)
           for r in sales.parse_outcomes(raw(spark, rows)).collect()}
    assert got == {"T1": ("null", 0, 0), "T2": ("unparsable", 0, 0), "T3": ("empty", 0, 0), "T4": ("ok", 2, 2)}


def test_sale_date_category_falls_back_to_folder(spark):
    rows = [("T1", "-", "S1", "{bad", "CARD")]
    q = sales.quarantine(sales.bronze(raw(spark, rows)), products(spark, ["P1"])).collect()
    assert q[0].TransactionDateCategory == "2025-01-02"
    assert q[0].TransactionDate is None
    assert dt.date(2025, 1, 2) == q[0].ProcessingDate
