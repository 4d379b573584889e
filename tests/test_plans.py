"""Physical plan checks: built-in expressions only, no nested-loop joins, one fact scan per rule set."""

import contextlib
import inspect
import io
import os
import re

import pytest

from larder import jobs

SKIP = {"copurchase_product_groups"}  # iterative; its rounds are separate plans


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def job_names():
    return [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.endswith("_of")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"] and name not in SKIP]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", job_names())
def test_no_python_evaluation_or_nested_loop_joins(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, f"{name} plans {node}"


def scans(text: str, table: str) -> int:
    return len(re.findall(rf"Scan parquet[^\n]*\n(?:[^\n]*\n)*?Location: [^\n]*{table}\.parquet", text))


@pytest.mark.parametrize("name", ["sales_quarantine", "sales_silver", "sales_feed_metrics"])
def test_one_scan_of_the_till_table(spark, tables, name):
    assert scans(plan(getattr(jobs, name)(spark, tables)), "pos_transactions") == 1


def test_deliveries_and_orders_metrics_scan_once(spark, tables):
    assert scans(plan(jobs.deliveries_feed_metrics(spark, tables)), "delivery_receipts") == 1
    assert scans(plan(jobs.orders_feed_metrics(spark, tables)), "replenishment_orders") == 1


def test_pruned_columns_reach_the_scan(spark, tables):
    text = plan(jobs.delivery_total_cost_check(spark, tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "Remarks" not in schema and "ExpiryDate" not in schema
    assert "PushedFilters: [IsNotNull(QuantityShipped), IsNotNull(UnitCost), IsNotNull(TotalCost)]" in text


@pytest.mark.parametrize("name, key, text", [
    ("basket_size_stats", "TransactionID", "Description"), ("basket_value_quantiles_approx", "TransactionID", "Description"),
    ("daily_profit_all_days", "TransactionDate", "ProductName"), ("category_daily_margin", "TransactionDate", "ProductName")])
def test_sales_are_not_grouped_by_product_texts(spark, tables, name, key, text):
    keys = re.findall(r"Keys \[\d+\]: ([^\n]*)", plan(getattr(jobs, name)(spark, tables)))
    assert any(key in k for k in keys) and not any(key in k and text in k for k in keys)


def test_stock_costs_sort_once_by_day(spark, tables):
    sorts = re.findall(r"\) Sort[^\n]*\n[^\n]*\nArguments: ([^\n]*)", plan(jobs.fifo_cost_of_goods(spark, tables)))
    assert len([s for s in sorts if "day#" in s and "until#" not in s]) == 1
