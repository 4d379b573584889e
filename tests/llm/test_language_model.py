import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import language_model as lm


def by_hand(rows):
    """The same model with plain dictionaries."""
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t, _ in rows]
    train = [t for t, r in zip(tokens, rows) if not r[2]]
    one = Counter(w for t in train for w in t)
    two = Counter(p for t in train for p in zip(["<s>"] + t, t))
    total, distinct = sum(one.values()), len(one)
    root = lambda w: (one[w] - lm.DISCOUNT if one[w] else lm.DISCOUNT * distinct + 1) / (total + 1)
    out = []
    for (key, _, held), t in zip(rows, tokens):
        score = 0
        for v, w in zip(["<s>"] + t, t):
            visits = len(train) if v == "<s>" else one[v]
            score += math.log10((two[v, w] + lm.ROOT_WEIGHT * root(w)) / (visits + lm.ROOT_WEIGHT))
        base = sum(math.log10((one[w] + 1) / (total + distinct + 1)) for w in t)
        out.append((str(key), bool(held), len(t), sum(one[w] > 0 for w in t), total, pytest.approx(base), pytest.approx(score)))
    return sorted(out, key=lambda r: r[:4])


def test_equals_plain_dictionaries(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda: "\n".join(rng.choice(["The", "the", "of", "river", "é", f"w{rng.randrange(400)}"]) for _ in range(rng.randrange(60)))
    rows = [(i, text(), i % 4 == 0) for i in range(150)]
    rows += [(500, None, False), (501, "", True), (None, "new words", None), (502, "la " * 9000, False), (502, "la " * 9000, False)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, held boolean, block int").repartition(3)
    got = sorted(((str(r[0]), *r[1:]) for r in lm.scored(docs, "held").collect()), key=lambda r: r[:4])
    assert got == by_hand(rows)
    assert lm.scored(docs.limit(0), "held").count() == 0
    assert lm.scored(docs.where("held"), "held").where("n_known > 0 or train_tokens > 0").count() == 0


def test_a_word_can_occur_more_often_than_32_bits_hold():
    # three blocks that each hold one word 4 billion times
    word = np.array([7], "<u8").tobytes()
    asked = pa.table({"counter": pa.array([0] * 3, pa.int32()), "block": [0, 1, 2], "kind": pa.array([lm._WORDS] * 3, pa.int32()),
                      "ngrams": pa.array([word] * 3, pa.binary()), "counts": pa.array([np.array([4 * 10**9], "<u4").tobytes()] * 3, pa.binary())})
    answer = lm._count(asked)
    assert [lm._bytes_as_totals(c).tolist() for c in answer["counts"].to_pylist()] == [[12 * 10**9]] * 3
    assert np.frombuffer(answer["ngrams"][0].as_py(), "<i8")[-2:].tolist() == [1, 12 * 10**9]


def test_beats_word_counts_on_held_out_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id", "text", "doc_id % 7 = 2 as held")
    row = lm.scored(docs, "held").where("held_out").selectExpr("sum(score) - sum(base_score) as gain").first()
    assert row.gain > 0
