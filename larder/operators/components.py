"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import saved


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node of an edge; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are.
    Chains shrink by a constant factor a round, so the rounds grow with the
    logarithm of the longest path.  Minima are taken map-side and joined back,
    so a node with very many neighbours is never gathered in one place.  Each
    round is written to the shared folder, which cuts its lineage.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    links = saved(edges.select(high.alias("high"), low.alias("low")).where("high != low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        # every edge's upper end moves to the smallest neighbour of its lower end
        smallest = links.groupBy("low").agg(F.lit(None).cast(links.schema["low"].dataType).alias("m")).unionByName(
            links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("m"))).groupBy("low").agg(F.min("m").alias("m"))
        large = links.join(smallest, "low").select("high", F.coalesce("m", "low").alias("low"))
        # and every lower end of a node moves to the smallest of them
        root = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(root, "high").select(F.inline(F.array(
            F.struct(F.col("high"), F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))))
        links = saved(small.where("high != low").distinct(), "links")
