import random

import numpy as np

from larder.llm import sketches
from tests.llm.test_similar import by_hand


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    for similarity in (0.3, 0.8):
        errors = []
        for _ in range(40):
            union = rng.integers(0, 2**48, 400, dtype=np.uint64)
            common = int(400 * similarity)
            a, b = np.concatenate([union[:common], union[common::2]]), np.concatenate([union[:common], union[common + 1::2]])
            x, y = sketches.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            errors.append((x == y).mean() - similarity)
        assert abs(np.mean(errors)) < 0.02
        assert np.std(errors) < (similarity * (1 - similarity) / sketches.PLACES) ** 0.5  # independent places would have this


def test_a_set_in_several_parts_has_one_signature(monkeypatch):
    shingles = np.random.default_rng(2).integers(0, 2**48, 5000, dtype=np.uint64)
    offsets = np.array([0, 3, 3, 4000, 5000])
    whole = sketches.signatures(shingles, offsets)
    monkeypatch.setattr(sketches, "WALKING", 700)
    assert (sketches.signatures(shingles, offsets) == whole).all()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 120, 400]))]
        for _ in range(rng.choice([1, 5, 60])):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((rng.randrange(10**6), " ".join(copy).title() if rng.random() < 0.3 else "\n".join(copy)))
    rows += [(5, None), (6, ""), (7, " \t"), (8, "one two"), (9, "One  two"), (3, "two one"), (None, "one two"), (None, None),
             (10, "la " * 9000), (11, "la la la la la"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, node string").repartition(3)
    got = [(str(r.doc_id), r.n_shingles, r.component_id) for r in sketches.near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows, 4), key=str)


def test_no_rows(spark):
    assert sketches.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
