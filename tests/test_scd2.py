import contextlib
import datetime as dt
import io
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.scd2 import with_version_at
from larder.plans import master

SCHEMA = (
    "ProductID string, ProductName string, CategoryID string, DepartmentID string, Description string, "
    "UnitOfMeasure string, StartDate date, DeleteFlag string, source_file string, sheet_name string, "
    "load_date date, ingested_at timestamp"
)
T0 = dt.datetime(2025, 1, 1)


def change(pid, day, name="n", flag=None, batch=0, sheet="s"):
    return (pid, name, "C1", "D1", None, "EA", dt.date(2025, 1, day), flag, f"f{batch}", sheet,
            dt.date(2025, 1, 1), T0 + dt.timedelta(hours=batch))


def history(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = master.product_history(df).select("ProductID", "ProductName", "__START_AT", "__END_AT").collect()
    return sorted(((r[0], r[1], r[2].day, r[3].day if r[3] else None) for r in out), key=lambda t: (t[0], t[2]))


def test_insert_update_delete_reinsert_and_late_update(spark):
    rows = [
        change("P1", 1, "a"), change("P1", 3, "b"), change("P1", 5, "b", "true"), change("P1", 7, "c"),
        change("P1", 2, "late", batch=1),
    ]
    assert history(spark, rows) == [
        ("P1", "a", 1, 2), ("P1", "late", 2, 3), ("P1", "b", 3, 5), ("P1", "c", 7, None),
    ]


def test_unchanged_reupload_adds_no_version(spark):
    rows = [change("P1", 1, "a"), change("P1", 4, "a", batch=1), change("P1", 6, "b", batch=2)]
    assert history(spark, rows) == [("P1", "a", 1, 6), ("P1", "b", 6, None)]


def test_same_sequence_latest_ingest_wins_and_nulls_ignored(spark):
    rows = [change("P1", 1, "old", batch=0), change("P1", 1, "new", batch=1), change(None, 1, "x"),
            ("P2", "y", None, None, None, None, None, None, "f", "s", dt.date(2025, 1, 1), T0)]
    assert history(spark, rows) == [("P1", "new", 1, None)]


def test_delete_of_unknown_key_and_flag_words(spark):
    rows = [change("P9", 2, "z", "TRUE"), change("P1", 1, "a"), change("P1", 2, "a", "yes")]
    assert history(spark, rows) == [("P1", "a", 1, None)]


def test_catalog_is_open_version(spark):
    rows = [change("P1", 1, "a"), change("P1", 3, "b"), change("P2", 1, "x"), change("P2", 2, "x", "true")]
    df = spark.createDataFrame(rows, SCHEMA)
    cat = master.current_products(master.product_history(df)).collect()
    assert [(r.ProductID, r.ProductName, r["__START_AT"].day) for r in cat] == [("P1", "b", 3)]


def brute_force(rows):
    """Plain-Python version history: the expected result in property tests."""
    by_key = {}
    for r in rows:
        pid, name, day, flag, batch = r[0], r[1], r[6], r[7], r[11]
        if pid is None or day is None:
            continue
        cur = by_key.setdefault(pid, {})
        key = (batch, r[8], r[9])
        if day not in cur or key > cur[day][0]:
            cur[day] = (key, name, (flag or "").lower() == "true")
    out = []
    for pid, days in by_key.items():
        seq = sorted(days.items())
        kept = []
        for d, (_, name, dele) in seq:
            if kept and (kept[-1][1], kept[-1][2]) == (name, dele):
                continue
            kept.append((d, name, dele))
        for i, (d, name, dele) in enumerate(kept):
            end = kept[i + 1][0] if i + 1 < len(kept) else None
            if not dele:
                out.append((pid, name, d.day, end.day if end else None))
    return sorted(out, key=lambda t: (t[0], t[2]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["P1", "P2"]), st.integers(1, 9), st.sampled_from(["a", "b"]),
                          st.sampled_from([None, "true", "false", "TRUE"]), st.integers(0, 3)),
                min_size=1, max_size=14))
def test_matches_brute_force_and_laws(spark, changes):
    rows = [change(p, d, n, f, batch=b, sheet=f"s{i:02d}") for i, (p, d, n, f, b) in enumerate(changes)]
    random.Random(7).shuffle(rows)
    got = history(spark, rows)
    assert got == brute_force(rows)
    for pid in {g[0] for g in got}:
        versions = sorted((g for g in got if g[0] == pid), key=lambda t: t[2])
        assert sum(1 for v in versions if v[3] is None) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a[3] is not None and a[3] <= b[2]


def test_cost_history_switch_retires_old_supplier(spark):
    schema = ("ProductID string, SupplierID string, SupplierPrice double, UpdatedOn timestamp, IsActive string, "
              "source_file string, sheet_name string, load_date date, ingested_at timestamp")
    rows = [
        ("P1", "S1", 1.0, T0, "true", "f", "s", dt.date(2025, 1, 1), T0),
        ("P1", "S2", 2.0, T0 + dt.timedelta(days=2), "true", "f", "s", dt.date(2025, 1, 1), T0),
        ("P1", "S2", 2.0, T0 + dt.timedelta(days=3), "Yes", "f", "s", dt.date(2025, 1, 1), T0),
        ("P1", "S2", 2.0, T0 + dt.timedelta(days=5), "FALSE", "f", "s", dt.date(2025, 1, 1), T0),
        ("P1", "S3", 3.0, T0 + dt.timedelta(days=8), "true", "f", "s", dt.date(2025, 1, 1), T0),
    ]
    hist = master.supplier_cost_history(spark.createDataFrame(rows, schema))
    got = sorted((r.SupplierID, r["__START_AT"].day) for r in hist.collect())
    assert got == [("S1", 1), ("S2", 3), ("S3", 9)]
    switches = master.supplier_switches(hist).collect()
    assert [(s.old_supplier, s.new_supplier) for s in switches] == [("S1", "S2")]


def test_versions_cross_periods(spark):
    base = dt.date(2020, 1, 1)
    days = [i for i in range(0, 1500) if i % 400 < 300]
    state = lambda i: (f"n{i // 45 % 3}", i // 45 % 7 == 3)  # the same for 45 days, so that months begin without a change
    rows = [("HOT", state(i)[0], "C1", "D1", None, "EA", base + dt.timedelta(days=i),
             "true" if state(i)[1] else None, "f", "s", base, T0) for i in days]
    rows += [(f"P{i}", "x", "C1", "D1", None, "EA", base, None, "f", "s", base, T0) for i in range(50)]
    changes = [i for i, before in zip(days, [None, *days]) if before is None or state(i) != state(before)]
    expected = [(state(i)[0], base + dt.timedelta(days=i), base + dt.timedelta(days=end) if end else None)
                for i, end in zip(changes, [*changes[1:], None]) if not state(i)[1]]
    got = master.product_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.ProductName, r["__START_AT"], r["__END_AT"]) for r in got if r.ProductID == "HOT") == sorted(expected)
    assert sum(r.ProductID != "HOT" and r["__END_AT"] is None for r in got) == 50


def test_versions_are_found_in_one_join(spark):
    history = spark.sql("""select k, v, timestamp(a) __START_AT, timestamp(b) __END_AT from values
        ('x', 1, '2024-02-10', '2024-11-05'), ('x', 2, '2024-11-05', null), ('y', 3, '2025-01-01', '2025-01-01 12:00:00') t(k, v, a, b)""")
    rows = spark.sql("""select k, n, timestamp(t) t from values ('x', 1, '2024-02-09'), ('x', 2, '2024-02-10'), ('x', 3, '2024-08-01'),
        ('x', 4, '2024-11-05'), ('x', 5, '2031-01-01'), ('x', 6, null), ('y', 7, '2025-01-01 11:59:59'), ('y', 8, '2025-01-01 12:00:00'),
        ('y', 9, '2031-01-01'), (null, 10, '2025-01-01'), ('x', 5, '2031-01-01') t(k, n, t)""")
    found = with_version_at(rows, history, ["k"], F.col("t"), {"v": "version_then"})
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        found.explain()
    assert len(re.findall(r"\w+Join ", out.getvalue())) == 1
    assert sorted((r.n, r.version_then) for r in found.collect()) == [
        (1, None), (2, 1), (3, 1), (4, 2), (5, 2), (5, 2), (6, None), (7, 3), (8, None), (9, None), (10, None)]
    assert with_version_at(rows, history.limit(0), ["k"], F.col("t"), {"v": "version_then"}).where("version_then is null").count() == 11
