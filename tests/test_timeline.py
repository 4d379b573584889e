"""The joint timeline of prices, costs and products, looked up moment by moment, and names of unknown products."""

import datetime as dt
import random

from larder.plans import deliveries, master

T0 = dt.datetime(2025, 1, 1)
TIMES = "__START_AT timestamp, __END_AT timestamp"


def versions(rng, key, values, step):
    """Random versions of one key that don't overlap, some of them with gaps, the last one perhaps open."""
    out, at = [], rng.randrange(10)
    while at < 40:
        end = at + rng.randrange(1, 12)
        out.append((*key, *rng.choice(values), T0 + at * step, T0 + end * step if end < 40 or rng.random() < 0.5 else None))
        if out[-1][-1] is None:
            break
        at = end + rng.choice([0, 0, 0, 3])
    return out


def in_force(rows, key, at):
    found = [r[len(key):-2] for r in rows if r[:len(key)] == key and r[-2] <= at and (r[-1] is None or at < r[-1])]
    assert len(found) < 2
    return found[0] if found else None


def test_timeline_shows_what_is_in_force_at_any_moment(spark):
    rng, hour, day = random.Random(6), dt.timedelta(hours=8), dt.timedelta(days=1)
    pairs = [(f"P{i}", f"S{j}") for i in range(5) for j in range(3)]
    prices = [v for pair in pairs for v in versions(rng, pair, [(2.0,), (3.0,), (None,)], hour)]
    costs = [v for i in range(4) for v in versions(rng, (f"P{i}",), [("A", 1.0), ("B", 1.0), (None, None)], hour)]
    products = [v for i in range(1, 6) for v in versions(rng, (f"P{i}",), [("n", "C1", "D"), ("m", "C1", "D")], day)]
    dates = [(*p[:-2], *(t and t.date() for t in p[-2:])) for p in products]
    rows = master.price_cost_timeline(
        spark.createDataFrame(dates, "ProductID string, ProductName string, CategoryID string, DepartmentID string, __START_AT date, __END_AT date"),
        spark.createDataFrame(prices, f"ProductID string, StoreID string, SellingPrice double, {TIMES}"),
        spark.createDataFrame(costs, f"ProductID string, SupplierID string, SupplierPrice double, {TIMES}")).collect()
    pieces = [(r.ProductID, r.StoreID, *tuple(r)[4:10], r.valid_from, r.valid_to) for r in rows]
    for pair in pairs:
        for n in range(200):
            at = T0 + n * hour
            price = in_force(prices, pair, at)
            expected = price and (*price, *(in_force(costs, pair[:1], at) or (None,) * 2), *(in_force(products, pair[:1], at) or (None,) * 3))
            assert in_force(pieces, pair, at) == expected
    starts = {p[:-1] for p in pieces}
    assert not any((*p[:-2], p[-1]) in starts for p in pieces)  # touching pieces differ
    assert all(r.margin == (None if None in (r.SellingPrice, r.SupplierPrice) else r.SellingPrice - r.SupplierPrice) for r in rows)


def test_unknown_products_get_current_ones_of_the_same_name(spark):
    rejected = spark.createDataFrame(
        [("X1", " Green\t TEA ", "PRODUCT_NOT_FOUND"), ("X1", "green tea", "PRODUCT_NOT_FOUND"), ("X2", None, "PRODUCT_NOT_FOUND"),
         ("X2", " \n", "PRODUCT_NOT_FOUND"), ("x1", "Old name", "PRODUCT_NOT_FOUND"), ("X3", "green-tea", "PRODUCT_NOT_FOUND"),
         ("P1", "green tea", "QUALITY_VIOLATION")], "ProductID string, ProductName string, InvalidationType string")
    a, b = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    history = spark.createDataFrame(
        [("P2", "Green Tea", a, None), ("P1", "old NAME", a, b), ("P1", "green  tea", b, None), ("P3", "green tea", a, b),
         ("P4", None, a, None), ("P5", "", a, None)], "ProductID string, ProductName string, __START_AT date, __END_AT date")
    got = {(r.unknown_id, r.name_key): (r.deliveries, r.candidates) for r in deliveries.product_suggestions(rejected, history).collect()}
    assert got == {("X1", "green tea"): (2, ["P1", "P2"]), ("X2", None): (1, []), ("X2", ""): (1, []), ("x1", "old name"): (1, ["P1"]),
                   ("X3", "green-tea"): (1, [])}
