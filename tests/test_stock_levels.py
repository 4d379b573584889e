"""Stock levels against loops over days."""

import datetime as dt
import random

from larder.plans import stock_levels

D0 = dt.date(2025, 1, 1)
SALES = "ProductID string, StoreID string, TransactionDate date, Quantity int"
DELIVERIES = "ReceiptID string, ShipmentDate string, StoreID string, ProductID string, QuantityShipped double, UnitCost double"
LINES = "ProductID string, StoreID string, OrderDate date, GeneratedDateTime timestamp, StoreInventory struct<CurrentStock: int, SafetyStock: int>"
LIMITS = "ProductID string, StoreID string, ThresholdQuantity int"


def day(n):
    return D0 + dt.timedelta(days=n)


def tables(spark):
    """The three inputs and, per pair, the stated stock and the movements of each day."""
    rng = random.Random(4)
    pairs = [(f"P{i}", f"S{j}") for i in range(5) for j in range(3)]
    at = lambda n: dt.datetime(2025, 1, 1, n)
    lines = [(*rng.choice(pairs), day(rng.randrange(40)), rng.choice([None, at(5), at(6)]), (rng.choice([None, *range(30)]), 1)) for _ in range(140)]
    lines += lines[:4] + [(None, "S0", D0, None, (3, 1)), ("P0", None, D0, None, (3, 1)), ("P0", "S0", None, None, (3, 1)), ("P0", "S0", D0, None, None)]
    came = [(*rng.choice(pairs), day(rng.randrange(-5, 45)), rng.randrange(1, 25)) for _ in range(150)]
    went = [(*rng.choice(pairs), day(rng.randrange(-5, 45)), rng.randrange(1, 12)) for _ in range(300)]
    came, went = came + came[:4], went + went[:4]
    stated = {}
    for p, s, d, generated, stock in lines:
        if None not in (p, s, d) and stock and stock[0] is not None:
            rank = (generated is not None, generated or D0, -stock[0])
            stated.setdefault((p, s), {}).setdefault(d, []).append((rank, stock[0]))
    stated = {pair: {d: max(found)[1] for d, found in days.items()} for pair, days in stated.items()}
    moves = {pair: [(d, q, 0) for p, s, d, q in came if (p, s) == pair] + [(d, 0, q) for p, s, d, q in went if (p, s) == pair] for pair in pairs}
    notes = [("R", str(d), s, p, float(q), 1.0) for p, s, d, q in came]
    notes += [("R", "-", "S0", "P0", 5.0, 1.0), (None, str(day(9)), "S0", "P0", 5.0, 1.0)]  # not sound
    frames = [spark.createDataFrame(rows, schema).repartition(3) for rows, schema in ((lines, LINES), (notes, DELIVERIES), (went, SALES))]
    return frames, stated, moves


def test_low_periods_equal_a_loop_over_days(spark):
    frames, stated, moves = tables(spark)
    limits = {pair: 4 + 3 * i for i, pair in enumerate(sorted(stated)) if i % 5}
    expected = []
    for pair, limit in limits.items():
        first = min(stated[pair])
        low = None
        for d in sorted({*stated[pair], *(m[0] for m in moves[pair] if m[0] >= first)}):
            since = max(x for x in stated[pair] if x <= d)
            level = stated[pair][since] + sum(came - went for x, came, went in moves[pair] if since <= x <= d)
            if level < limit:
                low = [*pair, limit, d, None, level] if low is None else [*low[:5], min(low[5], level)]
            elif low:
                expected.append((*low[:4], d, low[5]))
                low = None
        if low:
            expected.append(tuple(low))
    got = stock_levels.low_stock_periods(*frames, spark.createDataFrame([(*p, n) for p, n in limits.items()], LIMITS)).collect()
    assert len(got) == len(expected) > 20 and {tuple(r) for r in got} == set(expected)
    assert any(r.recovered_on is None for r in got)


def test_variances_equal_a_loop_over_counts(spark):
    frames, stated, moves = tables(spark)
    expected = set()
    for pair, counts in stated.items():
        days = sorted(counts)
        for a, b in zip(days, days[1:]):
            came, went = (sum(m[i] for m in moves[pair] if a <= m[0] < b) for i in (1, 2))
            expected.add((*pair, a, b, counts[a], counts[b], came, went, counts[b] - counts[a] - came + went))
    got = stock_levels.stock_count_variance(*frames).collect()
    assert len(got) == len(expected) > 20 and {tuple(r) for r in got} == expected
    assert stock_levels.stock_count_variance(frames[0].limit(0), *frames[1:]).count() == 0
