"""Reconciliation of landed records and release of lines after corrections, on real tables."""

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.operators import quality
from larder.plans import deliveries, orders, sales


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_reconciliation_adds_up_to_records_and_silver(spark, folder):
    rows = jobs.feed_record_reconciliation(spark, folder).collect()
    assert all(r.records == r.accepted_only + r.quarantined_only + r.both + r.neither for r in rows)
    total = lambda feed, *names: sum(r[n] for r in rows if r.feed == feed for n in names)
    silver = {"sales": jobs.sales_silver(spark, folder), "deliveries": jobs.deliveries_silver(spark, folder), "orders": jobs.orders_silver(spark, folder)}
    for feed, accepted in silver.items():
        assert total(feed, "accepted_only", "both") == accepted.count()
    assert total("deliveries", "records") == jobs.deliveries_bronze_ingest(spark, folder).count()
    outcomes = jobs.basket_parse_outcomes(spark, folder).agg(F.sum(F.greatest("line_count", F.lit(1)))).first()[0]
    assert total("sales", "records") == outcomes
    assert 0 < total("deliveries", "quarantined_only", "both") <= jobs.deliveries_quarantine(spark, folder).count()


def test_a_delivery_that_breaks_two_rules_counts_once(spark):
    # made-up delivery without a store and with a negative quantity
    columns = {c: F.lit(None).cast("string") for c in deliveries.RAW_COLUMNS}
    raw = spark.range(1).select(*(c.alias(n) for n, c in {
        **columns, "ReceiptID": F.lit("R1"), "ProductID": F.lit("P1"), "QuantityShipped": F.lit(-1.0), "UnitCost": F.lit(2.0), "TotalCost": F.lit(2.0),
        "source_file": F.lit("/landing/inbound_deliveries/2025-01-02/a.csv"), "file_arrived_at": F.current_timestamp()}.items()))
    products = spark.createDataFrame([], "ProductID string, ProductName string, CategoryID string, DepartmentID string, Description string, UnitOfMeasure string")
    costs = spark.createDataFrame([], "ProductID string, SupplierID string, SupplierPrice double")
    bronze = deliveries.bronze(raw)
    assert deliveries.quarantine(bronze, products, costs).count() == 2
    row = quality.reconciliation({"deliveries": deliveries.outcomes(bronze, products, costs)}).first()
    assert tuple(row)[2:] == (1, 0, 1, 0, 0)


def test_a_missing_field_of_a_till_row_quarantines_all_its_lines(spark):
    # made-up till row without a payment method
    basket = '[{"ProductID":"P1","Quantity":1,"UnitPrice":2},{"ProductID":"P1","Quantity":3,"UnitPrice":2}]'
    raw = spark.sql(f"""select 'T1' TransactionID, '2025-01-02 09:00:00' TransactionDateTime, 'S1' StoreID, '{basket}' ProductDetailsJson,
        cast(null as string) PaymentMethod, '/landing/daily_sales/2025-01-02/a.csv' source_file, timestamp'2025-01-02 10:00:00' file_arrived_at""")
    products = spark.sql("select 'P1' ProductID, 'n' ProductName, 'C' CategoryID, 'D' DepartmentID, 'x' Description, 'u' UnitOfMeasure")
    assert [(r.accepted, r.quarantined) for r in sales.outcomes(sales.bronze(raw), products).collect()] == [(True, True)] * 2
