import random

import pytest

from larder.llm import toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up sentences; "grimble" and words on "zornu" stand for abusive words in this test."""
    rng = random.Random(3)
    words = ["garden", "window", "letter", "river", "season", "market", "silver", "music", "winter", "corner", "the", "of"]
    rows, labels = [], []
    for i in range(400):
        text = [rng.choice(words) + rng.choice(["", "s", "ly"]) for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            text[rng.randrange(30)] = rng.choice(["Grimble,", "zornu" + rng.choice(["x", "ed", "ing"])])
        rows.append((i, " ".join(text), i))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (1, None), (9999, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, toxicity long"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_documents_and_disguises(spark, corpus):
    docs, labels = corpus
    scorer = toxicity.fit(docs, labels.where("doc_id % 4 != 2"))
    got = toxicity.with_toxicity(docs, scorer).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    assert got and all((r.toxicity >= toxicity.TOXIC_SCORE) == bool(r.toxic) for r in got)
    for hidden in ("gr1mble", "GR!MBL3", "g r i m b l e", "griiiimble", "g.r.i.m.b.l.e", "g_r_i_m_b_l_e", "griimble", "the 20rnux of"):
        assert scorer.score(f"the river {hidden} of winter") > toxicity.TOXIC_SCORE, hidden
    for clean in (None, "", " \n ", "1234 !!! 5", "a b c d e f g", "grim humble seasons", "x" * 20000, "la " * 20000):
        assert scorer.score(clean) < toxicity.TOXIC_SCORE


def test_empty_tables_and_missing_values(spark, corpus):
    docs, labels = corpus
    scorer = toxicity.fit(docs.limit(0), labels.limit(0))
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "river " * 5)], "doc_id long, text string")
    assert [0 <= r.toxicity < toxicity.TOXIC_SCORE for r in toxicity.with_toxicity(odd, scorer).collect()] == [True] * 4
