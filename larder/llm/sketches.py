"""Groups of near-duplicate documents found with SuperMinHash signatures.

Every shingle of a document walks through a random permutation of the signature's
places: its j-th place gets the value j plus a random fraction, if that is the
smallest value there so far.  Since one shingle never hits a place twice early on,
the places are correlated in a way that lowers the signature's variance, and as
soon as all places hold values below j no later step can change them.

Signatures are cut into bands.  Documents that agree in a band are candidates,
which are confirmed on their full shingle sets and joined into components.
Documents with equal sets are one node throughout, so exact copies are never
compared.  Each band's members first meet the most central of them; only members
that this leaves in different components are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import words
from larder.llm.similar import shingle_sets
from larder.operators.components import connected_components
from larder.session import saved

SHINGLE_WORDS = 4
PERCENT = 80
#: Two documents at the threshold agree in no band with a chance of 0.672 ** 25, or 1 in 20,000.
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
#: Shingles that walk through their permutations at once.
WALKING = 1 << 17

_FRACTION = np.uint64(40)  # bits of a value's random part; the rest is the step
_NEVER = np.uint64(2**64 - 1)


def signatures(shingles: np.ndarray, offsets: np.ndarray, places: int = PLACES) -> np.ndarray:
    """One row of ``places`` values per set of hashed shingles; sets without shingles keep the largest value."""
    out = np.full((len(offsets) - 1, places), _NEVER)
    row = words.row_of(offsets)
    for first in range(0, len(shingles), WALKING):
        _walk(shingles[first:first + WALKING], row[first:first + WALKING], out)
    return out


def _walk(shingles: np.ndarray, row: np.ndarray, out: np.ndarray) -> None:
    """Lowers the values in ``out`` by some shingles; a set may be spread over several calls."""
    places = out.shape[1]
    order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.uint16), (len(shingles), 1))
    flat, at = out.reshape(-1), np.arange(len(shingles))
    for step in range(places):
        random = words.mix(shingles[at] + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        other = step + ((random & np.uint64(0xFFFFFF)) * np.uint64(places - step) >> np.uint64(24)).astype(np.int64)
        place = order[at, other]
        order[at, other] = order[at, step]
        np.minimum.at(flat, row[at] * places + place, np.uint64(step) << _FRACTION | random >> np.uint64(24))
        rows = np.unique(row[at])
        open_rows = np.zeros(len(out), bool)
        open_rows[rows] = out[rows].max(axis=1) >= np.uint64(step + 1) << _FRACTION
        at = at[open_rows[row[at]]]
        if not len(at):
            return


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))


def _sketched(batches):
    """(key, digest, node, size, bands) of each (key, digest, text); equal sets have equal nodes."""
    for batch in batches:
        sets, offsets = shingle_sets(batch.column(2), SHINGLE_WORDS)
        sizes = np.diff(offsets)
        mixed = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(sets))])
        nodes = words.mix(mixed[offsets[1:]] - mixed[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        signs = signatures(sets, offsets).reshape(-1, BANDS, BAND_PLACES)[sizes > 0]
        bands = np.zeros(signs.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_PLACES):
            bands = words.mix(bands * np.uint64(0xD1342543DE82EF95) + signs[:, :, i])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(nodes), pa.array(sizes), _lists(np.where(sizes > 0, BANDS, 0), bands.ravel())],
            names=["key", "digest", "node", "n", "bands"])


def _sets(texts: pa.Array) -> pa.Array:
    sets, offsets = shingle_sets(texts, SHINGLE_WORDS)
    return _lists(np.diff(offsets), sets)


def _measured(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, common, links) of pairs of nodes, counted on their full sets."""
    side = lambda end: nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("shingles").alias(f"of_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("common")).withColumn(
        "links", 100 * F.col("common") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("common")))


def _between_groups(stars: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) around one centre that may link although they are in different components so far.

    Two sets that differ from the centre in x and y shingles differ from each
    other in x + y less twice the differences they agree in.  A shingle that no
    other set here holds can't be agreed in, which rules out nearly all pairs.
    """
    apart = F.col("n_a") + F.col("n_b") - 2 * F.col("common")
    around = stars.select(F.col("b").alias("centre"), F.col("a").alias("node"), F.col("n_a").alias("n"), apart.alias("apart"))
    centres = stars.select(F.col("b").alias("centre"), F.col("b").alias("node"), F.col("n_b").alias("n"), F.lit(0).alias("apart")).distinct()
    placed = saved(around.unionByName(centres).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "around")
    mixed = placed.groupBy("centre").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2").select("centre")
    placed = placed.join(mixed, "centre")
    held = nodes.join(placed.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    alone = held.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("node").alias("node")).where("sets = 1").groupBy("node").agg(
        F.count("*").alias("alone"))
    placed = placed.join(alone, "node", "left").withColumn("alone", F.coalesce("alone", F.lit(0))).where(
        100 * F.col("alone") <= (100 - PERCENT) * F.col("n"))
    placed = saved(placed, "around")
    x, y = (placed.select("centre", *(F.col(c).alias(f"{c}_{side}") for c in placed.columns if c != "centre")) for side in "xy")
    agreeing = F.least(F.col("apart_x") - F.col("alone_x"), F.col("apart_y") - F.col("alone_y"))
    # similar sets differ in at most this part of their shingles, counted over both
    room = (100 + PERCENT) * (F.col("apart_x") + F.col("apart_y") - 2 * agreeing) <= (100 - PERCENT) * (F.col("n_x") + F.col("n_y"))
    close = 100 * F.least("n_x", "n_y") >= PERCENT * F.greatest("n_x", "n_y")
    return x.join(y, (x["centre"] == y["centre"]) & (F.col("component_x") != F.col("component_y")) & (F.col("node_x") < F.col("node_y"))
                  & close & room).select(F.col("node_x").alias("a"), F.col("node_y").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) of every row.

    ``component_id`` is the smallest key that links lead to, the row's own
    included.  A text of fewer words than a shingle is one shingle.  A null or
    blank text has none and links with nothing, so its component is its own key.
    Repeated rows each get a row; rows with a null key take part, but name a
    component only if it has no other key.  Other columns don't matter.
    """
    key_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    sketched = saved(texts.mapInArrow(_sketched, f"key {key_type}, digest bigint, node bigint, n bigint, bands array<bigint>"), "sketches")

    members = sketched.select(F.explode("bands").alias("band"), "node").distinct()
    crowded = members.groupBy("band").agg(F.count("*").alias("mates")).where("mates > 1")
    members = saved(members.join(crowded, "band"), "members")
    # only candidates are compared, so only their texts are read again, one of each set
    wanted = sketched.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("digest").alias("digest"), F.first("n").alias("n"))
    again = texts.select("digest", "text").join(wanted, "digest").groupBy("node", "n").agg(F.first("text").alias("text"))
    nodes = saved(again.select("node", "n", F.arrow_udf(_sets, "array<bigint>")("text").alias("shingles")), "sets")
    central = members.join(members.groupBy("node").agg(F.sum("mates").alias("weight")), "node")
    centres = central.groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
    to_centre = members.join(centres, "band").where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    stars = saved(_measured(to_centre, nodes), "stars")
    links = stars.where("links").select("a", "b")

    rest = _between_groups(stars, connected_components(links), nodes)
    groups = connected_components(links.unionByName(_measured(rest, nodes).where("links").select("a", "b")))
    rows = sketched.select("key", "node", F.col("n").alias("n_shingles")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = rows.where("n_shingles > 0").groupBy("component").agg(F.min("key").alias("component_id"))
    found = rows.where("n_shingles > 0").join(names, "component").select("key", "n_shingles", "component_id")
    return found.unionByName(rows.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))).withColumnRenamed("key", key)
