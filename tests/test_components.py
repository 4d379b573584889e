import random

from larder.operators.components import connected_components


def by_hand(edges):
    parent = {x: x for e in edges for x in e}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    loose = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)] + [(5000, 5000)]
    rng.shuffle(chain)
    edges = chain + star + loose + loose[:5]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = by_hand([e for e in edges if e[0] != e[1]])
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_text_nodes_and_no_edges(spark):
    edges = spark.createDataFrame([("P2", "P1"), ("P3", "P2"), ("P9", "P8")], "a string, b string")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {
        "P1": "P1", "P2": "P1", "P3": "P1", "P8": "P8", "P9": "P8"}
    assert connected_components(edges.limit(0)).count() == 0
