import random
import re

import pytest

from larder.llm.decontaminate import hit_words, with_overlap, without_tests

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokens(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    doc, hit, found = tokens(text), set(), set()
    for item, body in items:
        w = tokens(body)
        size = min(window, len(w))
        for s in range(len(w) - size + 1) if w else ():
            for i in range(len(doc) - size + 1):
                if doc[i:i + size] == w[s:s + size]:
                    hit.update(range(i, i + size))
                    found |= {item} - {None}
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_brute_force(spark, block_bytes):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["Aa", "b", "c,", "é1", "d\n"]) for _ in range(n))
    items = [("7", text(9)), ("10", text(5)), ("2", text(4)), ("2", text(6)), ("short", "b aa"), ("none", None),
             ("empty", " ,. "), (None, text(7))]
    docs = [(i, text(rng.randrange(0, 60)), "x") for i in range(60)] + [
        (100, None, None), (101, "", "x"), (101, "", "x"), (None, items[0][1], "x"), (102, "b " * 5000, "x"), (103, "aa", "x")]
    got = with_overlap(spark.createDataFrame(docs, "doc_id long, text string, overlap string").repartition(3),
                       spark.createDataFrame(items, "item_id string, text string"), window=5, block_bytes=block_bytes)
    rows = got.select("doc_id", "text", hit_words(got["overlap"]).alias("n"), "overlap").collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.overlap.n_words, r.n, r.overlap["items"]) == by_hand(r.text, items, 5)
        doc = tokens(r.text)
        for p in r.overlap.passages:
            bodies = [tokens(b)[p.item_word:p.item_word + p.n_words] for i, b in items if i == p["item"]]
            assert doc[p.doc_word:p.doc_word + p.n_words] in bodies


def longest_by_hand(doc, items, window):
    """Ranges of words that some item holds, which can't grow and lie in no other such range."""
    ranges = set()
    for w in map(tokens, (body for _, body in items)):
        for a in range(len(doc)):
            for s in range(len(w)):
                n = 0
                while a + n < len(doc) and s + n < len(w) and doc[a + n] == w[s + n]:
                    n += 1
                if n and n >= min(window, len(w)):
                    ranges.add((a, a + n))
    return sorted(r for r in ranges if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in ranges))


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_are_as_long_as_they_get(spark, block_bytes):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    whole = " ".join(f"w{i}" for i in range(30))
    items = [("A", " ".join(["x", *whole.split()[9:20], "y"])), ("B", whole), ("C", "b c a"), *((str(i), text(12)) for i in range(8))]
    docs = [(0, f"z {whole} z"), *((i, text(40)) for i in range(1, 40)), (50, "a " * 300)]
    got = with_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"),
                       window=5, block_bytes=block_bytes).collect()
    for r in got:
        found = [(p.doc_word, p.doc_word + p.n_words) for p in r.overlap.passages]
        assert found == longest_by_hand(tokens(r.text), items, 5)
        for p in r.overlap.passages:
            assert tokens(dict(items)[p["item"]])[p.item_word:p.item_word + p.n_words] == tokens(r.text)[p.doc_word:p.doc_word + p.n_words]
    assert [(p["item"], p.doc_word, p.n_words) for p in got[0].overlap.passages] == [("B", 1, 30)]


def test_removes_only_documents_with_a_test_passage(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "x " + item[20:90], 5), (2, " ".join(item.split()[:9]), 6), (3, None, None)],
                                 "doc_id long, text string, _overlap int")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in without_tests(docs, tests).collect()} == {2, 3}
    assert without_tests(docs, tests).columns == docs.columns
    assert without_tests(docs, tests.limit(0)).count() == 3
    assert without_tests(docs.limit(0), tests).count() == 0
