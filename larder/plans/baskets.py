"""Market-basket analysis of validated sales.

Baskets are the distinct products of each distinct transaction (quantities
ignored, resent baskets collapsed).  Frequent sets are found level by level
(Apriori): only products frequent on their own are paired, and only triples
whose three pairs are all frequent are counted.  Candidates are rows of a join
on the transaction, and every count is a grouped aggregate that combines
map-side, so no row grows with the size of a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.session import saved


def basket_items(silver: DataFrame) -> DataFrame:
    """(TransactionID, ProductID) pairs, one per product in a basket."""
    return silver.where(F.col("TransactionID").isNotNull() & F.col("ProductID").isNotNull()).select(
        "TransactionID", "ProductID").distinct()


def _threshold(items: DataFrame, min_support: float) -> tuple[int, float]:
    """Number of baskets and the minimum basket count for a frequent set (one scalar job)."""
    n = items.select(F.count_distinct("TransactionID")).first()[0]
    return n, min_support * n


def _pairs(items: DataFrame, keep: DataFrame) -> DataFrame:
    """(TransactionID, a, b) for each two kept products of a basket, a before b."""
    kept = items.join(keep, "ProductID", "left_semi")
    a, b = (kept.select("TransactionID", F.col("ProductID").alias(name)) for name in "ab")
    return a.join(b, "TransactionID").where("a < b")


def frequent_items(items: DataFrame, min_count: float) -> DataFrame:
    return items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_count)


def frequent_pairs(items: DataFrame, singles: DataFrame, min_count: float) -> DataFrame:
    return _pairs(items, singles.select("ProductID")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")).where(
        F.col("together") >= min_count)


def frequent_triples(items: DataFrame, pairs: DataFrame, min_count: float) -> DataFrame:
    """Triples grown from a basket's frequent pairs with the same first product."""
    in_pairs = pairs.select(F.explode(F.array("a", "b")).alias("ProductID")).distinct()
    ab = _pairs(items, in_pairs).join(pairs, ["a", "b"], "left_semi")
    ac = ab.select("TransactionID", "a", F.col("b").alias("c"))
    bc = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    candidates = ab.join(ac, ["TransactionID", "a"]).where("b < c").join(bc, ["b", "c"], "left_semi")
    return candidates.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= min_count)


def item_pairs(silver: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Frequent product pairs with support, confidence both ways and lift."""
    items = saved(basket_items(silver), "items")
    n, min_count = _threshold(items, min_support)
    singles = frequent_items(items, min_count)
    pairs = frequent_pairs(items, singles, min_count)
    sa = singles.select(F.col("ProductID").alias("a"), F.col("baskets").alias("na"))
    sb = singles.select(F.col("ProductID").alias("b"), F.col("baskets").alias("nb"))
    joined = pairs.join(sa, "a").join(sb, "b")
    total = F.lit(float(n))
    return joined.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").cast("long"),
        (F.col("together") / total).alias("support"),
        (F.col("together") / F.col("na")).alias("confidence_ab"),
        (F.col("together") / F.col("nb")).alias("confidence_ba"),
        ((F.col("together") / total) / ((F.col("na") / total) * (F.col("nb") / total))).alias("lift"),
    )


def itemsets(silver: DataFrame, min_support: float = 0.002, max_size: int = 3) -> DataFrame:
    """All frequent product sets of 1 to ``max_size`` (at most 3) items."""
    if not 1 <= max_size <= 3:
        raise ValueError("max_size must be 1, 2 or 3")
    items = saved(basket_items(silver), "items")
    n, min_count = _threshold(items, min_support)
    total = F.lit(float(n))
    singles = frequent_items(items, min_count)
    out = singles.select(F.array("ProductID").alias("items"), F.lit(1).alias("size"), "baskets")
    if max_size >= 2:
        pairs = frequent_pairs(items, singles, min_count)
        out = out.unionByName(pairs.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"),
                                           F.col("together").alias("baskets")))
        if max_size >= 3:
            triples = frequent_triples(items, pairs, min_count)
            out = out.unionByName(triples.select(F.array("a", "b", "c").alias("items"), F.lit(3).alias("size"),
                                                 "baskets"))
    return out.select("items", F.col("size").cast("int"), F.col("baskets").cast("long"),
                      (F.col("baskets") / total).alias("support"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, group_id, group_size): connected components of (a, b) edges, named by their smallest node."""
    labels = connected_components(edges).withColumnRenamed("component", "group_id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("node", "group_id", F.col("group_size").cast("long"))


def copurchase_groups(spark: SparkSession, silver: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Products grouped into connected clusters of the frequent co-purchase graph."""
    pairs = item_pairs(silver, min_support).select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    return connected_groups(pairs).withColumnRenamed("node", "ProductID")
