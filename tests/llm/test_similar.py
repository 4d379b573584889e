import random
import re

import pytest

from larder.llm import similar


def by_hand(rows, n=5):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                parent[find(i)] = find(j)
    names: dict = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            names[find(i)] = min(key, names.get(find(i), key))
    return sorted((str(key), len(s), names.get(find(i))) for i, ((key, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("frequent", [1, 6])
def test_equals_all_pairs(spark, frequent):
    rng = random.Random(frequent)
    word = lambda: f"w{rng.randrange(3000)}"
    rows, passage = [], [word() for _ in range(40)]
    for group in range(12):
        base = [word() for _ in range(rng.choice([6, 9, 30, 120, 400]))]
        if group % 3 == 0:
            base = base[:20] + passage + base[20:]
        for _ in range(rng.choice([1, 5, 40])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 30)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [word() for _ in range(rng.randrange(3))]
            rows.append((rng.randrange(10**6), " ".join(copy).title() if rng.random() < 0.3 else "\n".join(copy)))
    rows += [(5, None), (6, ""), (7, " \t"), (8, "one two"), (9, "One  two"), (3, "two one"), (None, "one two"), (None, None),
             (12, "a b c d e f g h"), (13, "a b c d e f g h i"), (14, "z a b c d e f g h"), (15, "k l m n o p q"), (16, "k l m n o p q r"),
             (10, "la " * 9000), (11, "la la la la la"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(3)
    got = [(str(r.doc_id), r.n_shingles, r.component_id) for r in similar.similar_documents(docs, frequent=frequent).collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows), key=str)


def test_no_rows(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
