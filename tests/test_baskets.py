import itertools
from collections import Counter

import pytest

from larder.plans import baskets

SILVER = "TransactionID string, ProductID string"


def brute(baskets_by_id, min_support, size):
    n = len(baskets_by_id)
    counts = Counter()
    for items in baskets_by_id.values():
        for combo in itertools.combinations(sorted(items), size):
            counts[combo] += 1
    return {c: k for c, k in counts.items() if k >= min_support * n}, n


@pytest.fixture()
def data(spark):
    # Made-up baskets; T1 is resent twice and P1 appears twice in T2.
    raw = {
        "T1": ["P1", "P2", "P3"], "T2": ["P1", "P1", "P2"], "T3": ["P2", "P3"], "T4": ["P1", "P2", "P3", "P4"],
        "T5": ["P5"], "T6": ["P1", "P3"], "T7": ["P4", "P5"], "T8": ["P1", "P2", "P3"],
    }
    rows = [(t, p) for t, ps in raw.items() for p in ps] + [("T1", "P1"), ("T1", "P2"), (None, "P1"), ("T9", None)]
    sets = {t: set(ps) for t, ps in raw.items()}
    return spark.createDataFrame(rows, SILVER), sets


@pytest.mark.parametrize("min_support", [0.2, 0.3, 0.5])
def test_pairs_match_brute_force(data, min_support):
    df, sets = data
    expected, n = brute(sets, min_support, 2)
    got = {(r.product_a, r.product_b): r for r in baskets.item_pairs(df, min_support).collect()}
    assert {k: r.together for k, r in got.items()} == expected
    singles = Counter(p for s in sets.values() for p in s)
    for (a, b), r in got.items():
        assert r.support == pytest.approx(expected[(a, b)] / n)
        assert r.confidence_ab == pytest.approx(expected[(a, b)] / singles[a])
        assert r.lift == pytest.approx((expected[(a, b)] / n) / ((singles[a] / n) * (singles[b] / n)))


@pytest.mark.parametrize("min_support", [0.2, 0.3])
def test_itemsets_match_brute_force(data, min_support):
    df, sets = data
    expected = {}
    for size in (1, 2, 3):
        found, _ = brute(sets, min_support, size)
        expected.update(found)
    got = {tuple(r["items"]): r.baskets for r in baskets.itemsets(df, min_support).collect()}
    assert got == expected
    for items, count in got.items():
        for sub in itertools.combinations(items, len(items) - 1):
            if sub:
                assert got[sub] >= count


def test_one_very_large_basket(spark):
    large = [("BIG", f"P{i:04d}") for i in range(2000)]
    small = [(f"T{t}", f"P{p:04d}") for t in range(6) for p in (1, 2, 3)]
    got = {tuple(r["items"]): r.baskets for r in baskets.itemsets(spark.createDataFrame(large + small, SILVER), 0.9).collect()}
    assert got == {c: 7 for n in (1, 2, 3) for c in itertools.combinations(("P0001", "P0002", "P0003"), n)}


def test_connected_groups_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "f"), ("c", "x")]
    got = {r.node: (r.group_id, r.group_size) for r in
           baskets.connected_groups(spark.createDataFrame(edges, "a string, b string")).collect()}
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = Counter(find(v) for v in parent)
    assert got == {v: (find(v), comps[find(v)]) for v in parent}
