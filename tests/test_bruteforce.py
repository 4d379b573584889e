"""Reports against plain pandas versions of their definitions, on the tables with odd rows."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from larder import jobs

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.fixture(scope="module")
def sales_silver(spark, odd):
    return jobs.sales_silver(spark, odd).toPandas()


@pytest.fixture(scope="module")
def deliveries_silver(spark, odd):
    return jobs.deliveries_silver(spark, odd).toPandas()


@pytest.fixture(scope="module")
def orders_silver(spark, odd):
    return jobs.orders_silver(spark, odd).toPandas()


def strict_date(text):
    if not isinstance(text, str) or not DATE_RE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def rows(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else
                         (round(v, 6) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))


def spark_rows(df, cols):
    return rows(df.toPandas(), cols)


def test_store_daily_revenue(spark, odd, sales_silver):
    s = sales_silver
    expected = s.groupby(["TransactionDate", "StoreID"]).agg(
        transactions=("TransactionID", "nunique"), lines=("TransactionID", "size"), units=("Quantity", "sum"),
        revenue=("TotalAmount", "sum")).reset_index()
    cols = ["TransactionDate", "StoreID", "transactions", "lines", "units", "revenue"]
    assert spark_rows(jobs.store_daily_revenue(spark, odd), cols) == rows(expected, cols)


def test_forecast_vs_actual(spark, odd, sales_silver, orders_silver):
    daily = sales_silver.groupby(["ProductID", "StoreID", "TransactionDate"])["Quantity"].sum().to_dict()
    expected = []
    for o in orders_silver.itertuples(index=False):
        actual = sum(daily.get((o.ProductID, o.StoreID, o.OrderDate + dt.timedelta(days=i)), 0) for i in range(7))
        err = None if pd.isna(o.ForecastedDemand) else abs(int(o.ForecastedDemand) - actual)
        expected.append((o.OrderID, o.ProductID, o.StoreID, o.OrderDate, actual, err))
    got = [(r.OrderID, r.ProductID, r.StoreID, r.OrderDate, r.actual_units, r.abs_error)
           for r in jobs.forecast_vs_actual_sales(spark, odd).collect()]
    key = lambda t: tuple(str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_order_delivery_match(spark, odd, deliveries_silver, orders_silver):
    d = deliveries_silver.assign(shipped=deliveries_silver.ShipmentDate.map(strict_date))
    d = d[d.shipped.notna()]
    expected = []
    for o in orders_silver.itertuples(index=False):
        m = d[(d.ProductID == o.ProductID) & (d.StoreID == o.StoreID) & (d.SupplierID == o.SupplierID)
              & (d.shipped >= o.OrderDate) & (d.shipped <= o.ExpectedDeliveryDate + dt.timedelta(days=7))]
        delivered = float(m.QuantityShipped.sum()) if len(m) else 0.0
        first = min(m.shipped) if len(m) else None
        late = (first - o.ExpectedDeliveryDate).days if first else None
        expected.append((o.OrderID, o.ProductID, o.StoreID, round(delivered, 6),
                         round(delivered / o.RecommendedQuantity, 6), first, late))
    got = [(r.OrderID, r.ProductID, r.StoreID, round(r.delivered, 6), round(r.fill_rate, 6), r.first_delivery,
            r.days_late) for r in jobs.order_delivery_match(spark, odd).collect()]
    key = lambda t: tuple(str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_sales_price_vs_list(spark, odd, sales_silver):
    hist = jobs.selling_price_history(spark, odd).toPandas()
    versions = {}
    for h in hist.itertuples(index=False):
        versions.setdefault((h.ProductID, h.StoreID), []).append(
            (h[4], None if pd.isna(h[5]) else h[5], None if pd.isna(h.SellingPrice) else h.SellingPrice))
    expected = []
    for s in sales_silver.itertuples(index=False):
        t = dt.datetime.strptime(s.TransactionDateTime, "%Y-%m-%d %H:%M:%S")
        price = None
        for start, end, p in versions.get((s.ProductID, s.StoreID), []):
            if start <= t and (end is None or end > t):
                price = p
        diff = None if price is None else s.UnitPrice - price
        expected.append((s.TransactionID, s.ProductID, s.StoreID, t, s.UnitPrice, price, diff,
                         None if diff is None else diff == 0))
    got = [tuple(r) for r in jobs.sales_price_vs_list(spark, odd).collect()]
    key = lambda t: tuple(str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_delivery_cost_vs_history(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "delivery_receipts.parquet"))
    hist = jobs.supplier_cost_history(spark, odd).toPandas()
    by_product = {}
    for h in hist.itertuples(index=False):
        by_product.setdefault(h.ProductID, []).append((h[3], None if pd.isna(h[4]) else h[4], h.SupplierID,
                                                       h.SupplierPrice))
    expected = []
    for r in raw.itertuples(index=False):
        day = strict_date(r.ShipmentDate)
        if (r.ReceiptID is None or r.StoreID is None or r.ProductID is None or pd.isna(r.QuantityShipped)
                or pd.isna(r.UnitCost) or not r.QuantityShipped > 0 or not r.UnitCost >= 0 or day is None):
            continue
        end_of_day = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        then = [v for v in by_product.get(r.ProductID, []) if v[0] < end_of_day and (v[1] is None or v[1] > end_of_day)]
        now = [v for v in by_product.get(r.ProductID, []) if v[1] is None]
        sup_then, price_then = (then[0][2], then[0][3]) if then else (None, None)
        sup_now, price_now = (now[0][2], now[0][3]) if now else (None, None)
        price_then = None if price_then is None or pd.isna(price_then) else price_then
        price_now = None if price_now is None or pd.isna(price_now) else price_now
        sup_then = None if sup_then is None or pd.isna(sup_then) else sup_then
        sup_now = None if sup_now is None or pd.isna(sup_now) else sup_now

        def ok(sup, price):
            return bool(sup is not None and r.SupplierID is not None and sup == r.SupplierID
                        and price is not None and abs(r.UnitCost - price) <= 0.01)

        expected.append((r.ReceiptID, r.ProductID, r.SupplierID, day, r.UnitCost, sup_then, price_then, price_now,
                         ok(sup_then, price_then), ok(sup_now, price_now)))
    got = [tuple(r) for r in jobs.delivery_cost_vs_history(spark, odd).collect()]
    key = lambda t: tuple(str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_basket_size_stats(spark, odd, sales_silver):
    s = sales_silver.drop(columns=["LoadTimestamp", "SourceFileName", "ProcessingDate"]).drop_duplicates()
    per = s.groupby(["TransactionDate", "StoreID", "TransactionID"]).agg(
        lines=("TransactionID", "size"), units=("Quantity", "sum"), value=("TotalAmount", "sum")).reset_index()
    expected = per.groupby(["TransactionDate", "StoreID"]).agg(
        baskets=("TransactionID", "size"), mean_lines=("lines", "mean"), mean_units=("units", "mean"),
        mean_value=("value", "mean"), max_lines=("lines", "max"), max_value=("value", "max")).reset_index()
    cols = ["TransactionDate", "StoreID", "baskets", "mean_lines", "mean_units", "mean_value", "max_lines", "max_value"]
    assert spark_rows(jobs.basket_size_stats(spark, odd), cols) == rows(expected, cols)


def test_short_shelf_life(spark, odd, deliveries_silver):
    d = deliveries_silver.assign(ship=deliveries_silver.ShipmentDate.map(strict_date),
                                 exp=deliveries_silver.ExpiryDate.map(strict_date))
    d = d[d.ship.notna() & d.exp.notna()]
    d = d[[(e - s).days in range(0, 8) for s, e in zip(d.ship, d.exp)]]
    expected = d.groupby(["StoreID", "exp"]).agg(
        lines=("ProductID", "size"), quantity=("QuantityShipped", "sum"), products=("ProductID", "nunique"),
        value=("TotalCost", lambda v: v.sum(min_count=1))).reset_index().rename(columns={"exp": "ExpiryDate"})
    cols = ["StoreID", "ExpiryDate", "lines", "quantity", "products", "value"]
    assert spark_rows(jobs.short_shelf_life_deliveries(spark, odd), cols) == rows(expected, cols)


def test_late_file_report_for_deliveries(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "delivery_receipts.parquet"))
    raw["folder"] = raw.source_file.str.extract(r"/inbound_deliveries/(\d{4}-\d{2}-\d{2})/")[0].map(strict_date)
    raw["bdate"] = raw.ShipmentDate.map(strict_date)
    expected = []
    for f, g in raw.groupby("source_file"):
        dated = g[g.bdate.notna()]
        folder = g.folder.iloc[0]
        lags = [(folder - b).days for b in dated.bdate] if folder else []
        expected.append((f, folder, len(g), len(dated), int(sum(1 for b in dated.bdate if folder and b < folder)),
                         max(lags) if lags else None, min(dated.bdate) if len(dated) else None,
                         max(dated.bdate) if len(dated) else None))
    got = [(r.source_file, r.folder_date, r.rows, r.dated_rows, r.late_rows, r.max_lag_days, r.min_date, r.max_date)
           for r in jobs.late_file_report(spark, odd).collect() if r.feed == "deliveries"]
    key = lambda t: tuple(str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_resent_baskets_counts(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "pos_transactions.parquet"))
    raw = raw[raw.TransactionID.notna()]
    expected = {}
    for tid, g in raw.groupby("TransactionID"):
        if g.source_file.nunique() < 2:
            continue
        first = g.sort_values(["file_arrived_at", "source_file"]).source_file.iloc[0]
        content = {tuple(None if pd.isna(v) else v for v in r) for r in
                   g[["TransactionDateTime", "StoreID", "ProductDetailsJson", "PaymentMethod"]].itertuples(index=False)}
        expected[tid] = (g.source_file.nunique(), len(g), first, len(content) == 1)
    got = {r.TransactionID: (r.file_count, r.row_count, r.first_file, r.identical)
           for r in jobs.resent_sales_baskets(spark, odd).collect()}
    assert got == expected
