"""Jobs equal their independent DuckDB SQL over the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from larder import jobs
from larder.oracle import ORACLE_SQL

TABLES = ["pos_transactions", "delivery_receipts", "replenishment_orders", "product_changes",
          "shelf_price_changes", "supplier_cost_changes", "safety_thresholds", "inventory_marks", "workbook_cells"]


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 6) + 0.0
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are absent")
    return path


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, duck, sf_dir, name):
    got = getattr(jobs, name)(spark, sf_dir)
    result = duck.execute(ORACLE_SQL[name])
    cols = [d[0] for d in result.description]
    assert sorted(cols) == sorted(got.columns)
    expected = Counter(tuple(_norm(v) for v in row) for row in result.fetchall())
    actual = Counter(tuple(_norm(v) for v in row) for row in got.select(*cols).collect())
    assert actual == expected
