import datetime as dt

import pytest

D = dt.date(2025, 2, 28)
T = dt.datetime(2025, 2, 28, 22, 0)
SALES_GOLD = ("TransactionDate date, StoreID string, ProductID string, ProductName string, CategoryID string, "
              "UnitPrice int, TotalQuantity bigint, TotalAmount bigint, LoadTimestamp timestamp, ProcessingDate date")
DELIVERY_GOLD = ("ShipmentDate string, StoreID string, ProductID string, ProductName string, CategoryID string, "
                 "UnitCost double, DeliveredQuantity double, TotalDeliveryCost double, LoadTimestamp timestamp, "
                 "ProcessingDate date")


def sales_gold(spark, rows):
    return spark.createDataFrame([(D, s, p, "n", "C1", price, q, price * q, T, D) for s, p, price, q in rows],
                                 SALES_GOLD)


def delivery_gold(spark, rows):
    return spark.createDataFrame([("2025-02-27", s, p, "n", "C1", c, q, c * q, T, D) for s, p, c, q in rows],
                                 DELIVERY_GOLD)


def marks(spark, rows):
    return spark.createDataFrame(rows, "ProcessType string, LastUpdatedOn timestamp")


SILVER_SALES = "ProductID string, StoreID string, Quantity int, LoadTimestamp timestamp"
SILVER_DELIVERIES = "ProductID string, StoreID string, QuantityShipped double, LoadTimestamp timestamp"


T0 = dt.datetime(2025, 1, 1)


def hours(n):
    return T0 + dt.timedelta(hours=n)


def test_jdbc_round_trip(spark, scratch_dir):
    from larder.sources.jdbc import read_jdbc, write_jdbc

    url = "jdbc:derby:memory:larder_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    deltas = spark.createDataFrame([("P1", "S1", -3.0, T)],
                                   "ProductID string, StoreID string, DeltaQuantity double, UpdateTimestamp timestamp")
    write_jdbc(deltas, url, "INVENTORY_STAGING", props, column_types="ProductID VARCHAR(32), StoreID VARCHAR(16)")
    write_jdbc(deltas, url, "INVENTORY_STAGING", props)
    back = read_jdbc(spark, url, "INVENTORY_STAGING", props).collect()
    assert [(r["ProductID"], r["DeltaQuantity"]) for r in back] == [("P1", -3.0), ("P1", -3.0)]
