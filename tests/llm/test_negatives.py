import math
import random

from pyspark.sql import functions as F

from larder.llm import negatives


def by_hand(rows, positives=5, found=3):
    usable = [(k, label, [math.floor(256 * x) for x in v]) for k, label, v in rows
              if None not in (k, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for key, label, anchor in usable:
        if key % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), k, other) for k, other, v in usable if k != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:found]
            out |= {(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(window, 1)}
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(10)] for _ in range(6)]
    rows = [(i, rng.randrange(4), [rng.gauss(x, 0.1) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(40)]  # many equal scores
    rows += [(2000, None, rows[0][2]), (2005, 1, None), (2010, 1, [0.5, None]), (2015, 1, [float("nan")] * 10), (2020, 1, [float("inf")] * 10),
             (2025, 2, []), (2030, 2, [0.3, 0.2]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(3)
    as_floats = [(k, label, v) for k, label, v, _ in table.collect()]
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(got) > 1000
    assert {tuple(r) for r in got} == by_hand(as_floats) and len(got) == len(by_hand(as_floats))


def test_nothing_to_find(spark):
    schema = "vec_id long, label int, embedding array<float>"
    anchor = F.col("vec_id") % 5 == 0
    assert negatives.hard_negatives(spark.createDataFrame([], schema), anchor).count() == 0
    alone = spark.createDataFrame([(0, 1, [0.5, 0.5]), (1, 1, [0.5, 0.4])], schema)
    assert negatives.hard_negatives(alone, anchor).count() == 0
