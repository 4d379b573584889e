"""Documents whose sets of word shingles overlap, by an exact similarity join.

Two sets link when the shared shingles are at least ``PERCENT`` of their union.
Shingles are ordered from rare to frequent.  Two sets that link then share a
shingle early in that order, and the index holds no more than that:

* single shingles of the rare class, from the prefix that the threshold allows;
* combinations of two neighbouring shingles of the frequent class, from a
  longer prefix, for documents that have too few rare ones.

Of x shingles at most x / 5 lie outside a linked set, and both sets together
hold at most x / 4 that they don't share.  So if the sets share no rare
shingle, more frequent ones are shared in the longer prefix than the others can
keep apart, and two of them are neighbours in both sets.

Shingles of a single document can't be shared.  They are counted first, which
rules out most documents; only the others are indexed and compared.

Large groups are linked through their least changed member first, the pivot.
Two sets that share a key but are not connected by then are compared only if
their differences from the pivot leave room for a link: they would have to agree
in most of these differences, and shingles that no other document holds can't
agree.  So no link is lost, and copies are not compared with each other.  A pair
that shares many keys is formed under the first of them, not under each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm import words
from larder.operators.components import connected_components
from larder.session import saved

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles in at least 2**6 documents are indexed in combinations of two.
FREQUENT = 6
#: A pair is not formed again under a key if it shares one of so many keys before it.
KEYS_BEFORE = 12
#: Shingles that one exchange between documents and counters holds at most (besides one long document).
BATCH_SHINGLES = 1 << 22

_EXCHANGE = "bucket int, batch bigint, kind int, shingles binary, counts binary"
_BYTES = 6  # of a shingle's hash


def _packed(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _BYTES, 8), np.uint8)
    out[:, :_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _BYTES)
    return out.view("<u8").ravel()


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    found, sizes = [], []
    for _, _, data, rows in words.pieces(texts):
        hashes, offsets, _ = words.word_hashes(data, rows)
        grams, offsets = words.ngrams(hashes, offsets, n)
        grams >>= np.uint64(64 - 8 * _BYTES)
        row = words.row_of(offsets)
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        found.append(grams[new])
        sizes.append(np.bincount(row[new], minlength=len(rows) - 1))
    if not sizes:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _ask(buckets: int, n: int):
    """Sends each document's shingles to the buckets that count them, and the documents' own values along."""

    def ask(batches):
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            sets, offsets = shingle_sets(batch.column(1), n)
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_SHINGLES, "right")) - 1)
                own, starts = sets[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                key = part << 32 | number
                number += 1
                mixed = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(own))])
                nodes = words.mix(mixed[starts[1:]] - mixed[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)
                table = pa.record_batch([batch.column(0).slice(first, last - first), pa.array(nodes), pa.array(np.diff(starts))],
                                        names=["doc_id", "node", "n"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as out:
                    out.write_batch(table)
                rows = [(key % buckets, key, 0, sink.getvalue().to_pybytes(), b"")]
                bucket = (own % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
                order = np.argsort(bucket, kind="stable")
                doc = words.row_of(starts)[order]
                own, ends = own[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
                for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    if b > a:
                        rows.append((k, key, 1, _packed(own[a:b]), np.bincount(doc[a:b], minlength=last - first).astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["bucket", "batch", "kind", "shingles", "counts"])
                first = last

    return ask


def _count(table: pa.Table) -> pa.Table:
    """Answers with the shingles that several documents hold, each with the logarithm of their number."""
    asked = [(i, _unpacked(s)) for i, (kind, s) in enumerate(zip(table["kind"].to_pylist(), table["shingles"].to_pylist())) if kind]
    shingles, counts = table["shingles"].to_pylist(), table["counts"].to_pylist()
    if asked:
        every = np.concatenate([s for _, s in asked])
        order = np.argsort(every)
        ranked = every[order]
        begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        sizes = np.diff(np.concatenate([begins, [len(ranked)]]))
        levels = np.empty(len(every), np.uint8)
        levels[order] = np.repeat(np.log2(sizes).astype(np.uint8), sizes)
        at = 0
        for i, own in asked:
            level = levels[at:at + len(own)]
            at += len(own)
            doc = np.repeat(np.arange(len(counts[i]) // 4), np.frombuffer(counts[i], "<u4"))
            shared = level > 0
            shingles[i] = _packed(own[shared]) + level[shared].tobytes()
            counts[i] = np.bincount(doc[shared], minlength=len(counts[i]) // 4).astype("<u4").tobytes()
    return pa.table([table["bucket"], table["batch"], table["kind"], pa.array(shingles, pa.binary()), pa.array(counts, pa.binary())],
                    names=table.column_names)


def _gather(table: pa.Table, frequent: int) -> pa.Table:
    """Each document with its size and, where it may link, its shared shingles from rare to frequent."""
    docs, shingles, levels, doc = None, [], [], []
    for kind, data, counts in zip(*(table[c].to_pylist() for c in ("kind", "shingles", "counts"))):
        if not kind:
            docs = pa.ipc.open_stream(data).read_all().combine_chunks()
            continue
        size = len(data) // (_BYTES + 1)
        shingles.append(_unpacked(data[:size * _BYTES]))
        levels.append(np.frombuffer(data, np.uint8, size, size * _BYTES))
        doc.append(np.repeat(np.arange(len(counts) // 4), np.frombuffer(counts, "<u4")))
    n, node = docs["n"].to_numpy(), docs["node"].to_numpy()
    kept: list[bytes | None] = [None] * len(n)
    rare, alone = np.zeros(len(n), np.int64), n
    if shingles:
        shingles, levels, doc = np.concatenate(shingles), np.concatenate(levels), np.concatenate(doc)
        order = np.lexsort((shingles, levels, doc))
        shingles, levels, doc = shingles[order], levels[order], doc[order]
        ends = np.searchsorted(doc, np.arange(len(n) + 1))
        alone = n - np.diff(ends)  # shingles that no other document holds
        first = np.zeros(len(n), bool)
        first[np.unique(node, return_index=True)[1]] = True
        for i in np.flatnonzero(first & (n >= 4) & (alone <= n * (100 - PERCENT) // 100)):
            a, b = ends[i], ends[i + 1]
            kept[i] = _packed(shingles[a:b])
            rare[i] = alone[i] + np.searchsorted(levels[a:b], frequent)
    return pa.table([docs["doc_id"], docs["node"], docs["n"], pa.array(alone), pa.array(rare), pa.array(kept, pa.binary())],
                    names=["doc_id", "node", "n", "alone", "rare", "shared"])


def _keys(ns: pa.Array, rares: pa.Array, shared: pa.Array) -> pa.Array:
    """The index keys of each set."""
    out = []
    for n, rare, data in zip(ns.to_pylist(), rares.to_pylist(), shared.to_pylist()):
        own = _unpacked(data)
        alone, spare = n - len(own), n * (100 - PERCENT) // 100
        keys = own[:max(0, min(rare, spare + 1) - alone)]
        if rare <= spare:
            often = own[rare - alone:][:(spare - rare) + (n // 4 - rare) + 2]
            keys = np.concatenate([keys, words.mix(often[:-1] * np.uint64(0x9E3779B97F4A7C15) + often[1:])])
        out.append(keys.view(np.int64))
    sizes = np.cumsum([0, *map(len, out)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(out) if out else [], pa.int64()))


def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two sets share."""
    return pa.array([len(np.intersect1d(_unpacked(s), _unpacked(t), assume_unique=True))
                     for s, t in zip(a.to_pylist(), b.to_pylist())], pa.int64())


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs of nodes with their sizes, the shingles they share, and whether they link."""
    one = sets.groupBy("node").agg(F.first("n").alias("n"), F.first("shared").alias("shared"))
    left = pairs.join(one.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa")), "a")
    both = left.join(one.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("sb")), "b")
    common = both.withColumn("common", F.arrow_udf(_common, "bigint")("sa", "sb")).select("a", "b", "na", "nb", "common")
    return common.withColumn("links", 100 * F.col("common") >= PERCENT * (F.col("na") + F.col("nb") - F.col("common")))


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                      frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    ``component_id`` is the smallest key that links lead to, the row's own
    included.  A text of fewer words than a shingle is one shingle; a null or
    empty text has none and links with nothing.  Rows with a null key take
    part like others, but a component is named by a key if it has any.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = docs.schema[key].dataType.simpleString()
    sets = saved(docs.select(F.col(key), F.col(text)).mapInArrow(_ask(buckets, shingle_words), _EXCHANGE)
                 .groupBy("bucket").applyInArrow(_count, _EXCHANGE)
                 .groupBy("batch").applyInArrow(lambda t: _gather(t, frequent), f"doc_id {key_type}, node bigint, n bigint, alone bigint, rare bigint, shared binary"), "sets")
    may_link = sets.where("shared is not null")
    fields = F.struct((F.col("rare") * 1000 / F.col("n")).cast("int").alias("changed"), "node", "n", "alone")
    index = saved(may_link.select(F.explode(F.arrow_udf(_keys, "array<bigint>")("n", "rare", "shared")).alias("k"), fields.alias("set"))
                  .distinct(), "index")

    pivots = index.groupBy("k").agg(F.min("set").alias("pivot"), F.max("set").alias("last")).where("pivot != last").drop("last")
    members = saved(index.join(pivots, "k"), "members")
    close = lambda x, y: (100 * F.least(x, y) >= PERCENT * F.greatest(x, y))
    to_pivot = members.where("set != pivot").where(close(F.col("set.n"), F.col("pivot.n"))).select(
        F.col("set.node").alias("a"), F.col("pivot.node").alias("b")).distinct()
    stars = saved(_measured(to_pivot, may_link), "stars")
    links = stars.where("links").select("a", "b")

    groups = connected_components(links)
    apart = F.when(F.col("node") == F.col("b"), F.lit(0)).otherwise(F.col("na") + F.col("nb") - 2 * F.col("common"))
    members = members.select("k", "set.node", "set.n", "set.alone", F.col("set.node").alias("a"), F.col("pivot.node").alias("b")).join(
        groups, "node", "left").join(stars.drop("links"), ["a", "b"], "left").select(
        "k", "node", "n", "alone", F.coalesce("component", "node").alias("component"), apart.alias("apart"))
    members = saved(members, "members")
    mixed = members.groupBy("k").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2").select("k")
    before = Window.partitionBy("node").orderBy("k").rowsBetween(-KEYS_BEFORE, -1)
    open_keys = saved(members.join(mixed, "k").withColumn("before", F.collect_list("k").over(before)), "open")
    x, y = (open_keys.select("k", *(F.col(c).alias(f"{c}_{side}") for c in open_keys.columns if c != "k")) for side in "xy")
    # sets that differ by d link from (100 + PERCENT) / (100 - PERCENT) * d shingles on, counted over both
    agreeing = F.least(F.col("apart_x") - F.col("alone_x"), F.col("apart_y") - F.col("alone_y"))
    room = (F.col("apart_x") + F.col("apart_y") - 2 * agreeing) * (100 + PERCENT) <= (F.col("n_x") + F.col("n_y")) * (100 - PERCENT)
    rest = x.join(y, (x["k"] == y["k"]) & (F.col("component_x") != F.col("component_y")) & (F.col("node_x") < F.col("node_y"))
                  & close(F.col("n_x"), F.col("n_y")) & F.coalesce(room, F.lit(True))
                  & ~F.arrays_overlap("before_x", "before_y")).select(
        F.col("node_x").alias("a"), F.col("node_y").alias("b")).distinct()
    links = links.unionByName(_measured(rest, may_link).where("links").select("a", "b"))

    groups = connected_components(links)
    rows = sets.select("doc_id", "node", F.col("n").alias("n_shingles")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    empty = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.where("n_shingles > 0").join(names, "component").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with the smallest key of their group.

    Documents without words all stay, and so do rows without a key.  Rows that
    agree in key and text count as one document.
    """
    groups = saved(similar_documents(docs, text, key).where("n_shingles > 0"), "groups")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    first = groups.where("doc_id = component_id").groupBy("doc_id").count()
    again = saved(first.where("count > 1").select(F.col("doc_id").alias(key)), "again")
    rest = docs.join(copies, key, "left_anti").select(*docs.columns)
    if again.isEmpty():
        return rest
    return rest.join(again, key, "left_anti").unionByName(rest.join(again, key, "left_semi").dropDuplicates([key, text])).select(*docs.columns)
