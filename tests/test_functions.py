import pytest
from pyspark.sql import functions as F

from larder.functions import columns as C


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('[{"ProductID":"P1","Quantity":2,"UnitPrice":3}]', [("P1", 2, 3)]),
        ('{"ProductID":"P1","Quantity":2,"UnitPrice":3}', [("P1", 2, 3)]),
        ("[]", []),
        ("[null]", [None]),
        ("[1,2]", None),
        ("{bad", None),
        ("", None),
        (None, None),
        ('[{"ProductID":"P1","Quantity":2', None),
        ('[{"ProductID":"P1","Quantity":2.5,"UnitPrice":"3"}]', [("P1", None, None)]),
        ('[{"ProductID":123,"Quantity":2,"UnitPrice":3}]', [(None, 2, 3)]),
        ('[{"ProductID":{"a":1},"Quantity":2,"UnitPrice":3}]', [(None, 2, 3)]),
        ('[{"ProductID":"P1","Quantity":2,"UnitPrice":3}] x', None),
        ('[{"productid":"P1","Quantity":2.0,"UnitPrice":3}]', [(None, None, 3)]),
        (' [{"ProductID":"a]b","Quantity":2,"UnitPrice":3}]\n', [("a]b", 2, 3)]),
        ('[{"ProductID":"P1","Quantity":2,"UnitPrice":3}]]', None),
        ('[{"ProductID":"P1","Quantity":2,"UnitPrice":3}] {}', None),
        ('[{"ProductID":"P1","Quantity":2,"UnitPrice":3}][{"ProductID":"P2","Quantity":1,"UnitPrice":1}]', None),
        ('[{"ProductID":"P1","Quantity":2,"UnitPrice":3}],"x":[1]', None),
        ('{"ProductID":"P1","Quantity":2,"UnitPrice":3}}', None),
    ],
)
def test_parse_basket(spark, text, expected):
    got = _one(spark, C.parse_basket(F.col("v")), text)
    if expected is None:
        assert got is None
    else:
        assert [None if r is None else tuple(r) for r in got] == expected


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2025-01-01 10:00:00", True),
        ("2025-02-30 10:00:00", False),
        ("2025-01-01", False),
        ("-", False),
        ("01/02/2025 10:00", False),
        (None, False),
        (" 2025-01-01 10:00:00", False),
    ],
)
def test_strict_sale_time(spark, text, ok):
    assert (_one(spark, C.parse_strict_timestamp_utc(F.col("v")), text) is not None) == ok
    assert (_one(spark, C.sale_date(F.col("v")), text) is not None) == ok


def test_sale_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, F.unix_timestamp(C.parse_strict_timestamp_utc(F.col("v"))), "2025-01-01 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1735689600


def test_folder_date(spark):
    path = "/landing/daily_sales/2025-01-03/pos_1.csv"
    assert str(_one(spark, C.folder_date(F.col("v"), "daily_sales"), path)) == "2025-01-03"
    assert _one(spark, C.folder_date_text(F.col("v"), "inbound_deliveries"), path) == ""


@pytest.mark.parametrize(
    "text, ok",
    [
        ("ann.smith@example.com", True),
        ("ann.smith@example.com\n", True),
        ("ann.smith@example.com\r", False),
        (" ann@example.com", False),
        ("ann@example.c", False),
        ("josé@example.com", False),
        (None, False),
        ("not an address", False),
    ],
)
def test_email_check(spark, text, ok):
    # Addresses are made up for the test.
    assert _one(spark, C.is_valid_email(F.col("v")), text) is ok


@pytest.mark.parametrize(
    "raw, clean",
    [
        (" Unit Price (GBP) ", "Unit_Price_GBP"),
        ("Start Date", "Start_Date"),
        ("{DeleteFlag}", "DeleteFlag"),
        ("Unit;OfMeasure", "UnitOfMeasure"),
        ("ProductID\t", "ProductID"),
        ("Margin %", "Margin_%"),
        ("a=b\nc", "abc"),
    ],
)
def test_clean_header(spark, raw, clean):
    assert _one(spark, C.clean_header(F.col("v")), raw) == clean


@pytest.mark.parametrize("flag, deleted", [("TRUE", True), ("true", True), ("yes", False), (None, False)])
def test_delete_flag(spark, flag, deleted):
    assert _one(spark, C.delete_flag(F.col("v"), "true"), flag) is deleted


def test_tolerance_on_doubles(spark):
    df = spark.createDataFrame([(1.01, 1.00), (10.01, 10.00)], "a double, b double")
    got = [r[0] for r in df.select(C.within_tolerance(F.col("a"), F.col("b"))).collect()]
    assert got == [False, True]


def test_local_time_shifts_to_london(spark):
    import datetime as dt

    got = _one(spark, C.local_time(F.col("v")), dt.datetime(2025, 7, 1, 12, 0), "v timestamp")
    assert got == dt.datetime(2025, 7, 1, 13, 0)
