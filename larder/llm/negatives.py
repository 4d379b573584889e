"""Hard negatives for contrastive training, found with an inverted multi-index.

For each anchor the closest rows of its own label are its positives, and rows of
other labels whose score lies in a window below a positive's are its negatives.

Vectors are cut in two halves, each with a codebook of its own, so that pairs of
codewords form cells.  A cell's score with an anchor is bounded by both halves'
scores with their codewords plus the codewords' radii.  A heap visits cells from
the highest bound down and stops when no window can get a better row, so results
are exact, whatever rows the codebooks were fitted on.

Rows are dealt evenly into shards and anchors into blocks.  Each pair of them is
one task, which holds the anchors and streams the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import saved

#: Rows that the codebooks are fitted on; all rows are indexed.
SAMPLE_ROWS = 4096
CODEWORDS = 8
#: Anchors that a task holds, and rows that it streams; there are at least as many shards as cores.
BLOCK_ANCHORS = 1 << 13
SHARD_ROWS = 1 << 20
#: Cells are scored together until they hold so many rows.
SCORED_ROWS = 1024

_FOUND = "anchor_id bigint, place int, id bigint, score bigint"


def _matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Integer vectors as rows of floats, short ones filled with zeros."""
    ends = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]
    sizes = np.diff(ends)
    out = np.zeros((len(vectors), dimensions))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], sizes)] = values
    return out


def _nearest(x: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return np.argmin((codewords ** 2).sum(axis=1) - 2 * x @ codewords.T, axis=1)


def _codebook(x: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Codewords of a sample by k-means."""
    codewords = x[:CODEWORDS].copy()
    for _ in range(rounds):
        own = _nearest(x, codewords)
        for i in np.unique(own):
            codewords[i] = x[own == i].mean(axis=0)
    return codewords


class _Cells:
    """Rows of one batch, sorted by the pair of codewords nearest to their halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.half = codebooks[0].shape[1]
        halves = x[:, :self.half], x[:, self.half:]
        own = [_nearest(h, c) for h, c in zip(halves, codebooks)]
        self.codebooks, self.radii = codebooks, []
        for h, c, i in zip(halves, codebooks, own):
            radius = np.full(len(c), -np.inf)
            np.maximum.at(radius, i, np.sqrt(((h - c[i]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = own[0] * len(codebooks[1]) + own[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest score that each anchor can have with a codeword's rows."""
        out = []
        for q, c, r in zip((anchors[:, :self.half], anchors[:, self.half:]), self.codebooks, self.radii):
            length = np.sqrt((q ** 2).sum(axis=1))[:, None]
            reach = np.where(np.isfinite(r), r, 0)
            # a little more than the exact bound, so that rounding never hides a row
            out.append(np.where(np.isfinite(r), q @ c.T + length * reach * (1 + 1e-9) + 1e-3, -np.inf))
        return out

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, last row + 1) of the cells with rows, from the highest summed bound down."""
        i_order, j_order = np.argsort(-first), np.argsort(-second)
        a, b = first[i_order].tolist(), second[j_order].tolist()
        i_order, j_order, width = i_order.tolist(), j_order.tolist(), len(b)
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if bound == np.inf:
                return
            if j + 1 < width:
                heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            cell = i_order[i] * width + j_order[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]


class _Best:
    """The best rows found so far for each window of one anchor."""

    def __init__(self, lows: list[int], highs: list[int], wanted: int):
        self.windows = [(low, high, []) for low, high in zip(lows, highs)]
        self.wanted = wanted
        self.settle()

    def settle(self) -> None:
        """The lowest score that could still change a window."""
        self.need = min((max(low, best[0][0]) if len(best) == self.wanted else low
                         for low, high, best in self.windows if low <= high), default=np.inf)
        self.most = max((high for low, high, _ in self.windows if low <= high), default=-np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for score, key in zip(scores.astype(np.int64).tolist(), ids.tolist()):
            for low, high, best in self.windows:
                if low <= score <= high:
                    if len(best) < self.wanted:
                        best.append((score, -key))
                        heapify(best)
                    elif (score, -key) > best[0]:
                        heappop(best)
                        heappush(best, (score, -key))
        self.settle()


def _search(codebooks: tuple[np.ndarray, np.ndarray], wanted: int, same_label: bool):
    """A task: anchors come first, rows stream past them."""
    dimensions = codebooks[0].shape[1] + codebooks[1].shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, vectors, best = [], [], [], []
        anchors = None
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            if (kinds[1:] < kinds[:-1]).any() or anchors is not None and (kinds == 0).any():
                raise RuntimeError("anchors must come before the rows they are compared with")
            split = int(np.searchsorted(kinds, 1))
            if split:
                own = batch.slice(0, split)
                keys += own["id"].to_pylist()
                labels += own["label"].to_pylist()
                vectors.append(_matrix(own["vector"], dimensions))
                best += [_Best(low, high, wanted) for low, high in zip(own["lows"].to_pylist(), own["highs"].to_pylist())]
            if split == batch.num_rows or not keys:
                continue
            if anchors is None:
                anchors = np.concatenate(vectors)
            rows = batch.slice(split)
            cells = _Cells(rows["id"].to_numpy(), rows["label"].to_numpy(zero_copy_only=False), _matrix(rows["vector"], dimensions), codebooks)
            bounds = cells.bounds(anchors)
            for n, (key, label, found) in enumerate(zip(keys, labels, best)):
                part, size = [], 0
                for bound, first, last in cells.visit(bounds[0][n], bounds[1][n]):
                    if bound < found.need:
                        break
                    part.append((first, last))
                    size += last - first
                    if size >= SCORED_ROWS:
                        _score(cells, part, anchors[n], key, label, found, same_label)
                        part, size = [], 0
                if part:
                    _score(cells, part, anchors[n], key, label, found, same_label)
        rows = [(key, place, -other, score) for key, found in zip(keys, best)
                for place, (_, _, own) in enumerate(found.windows) for score, other in own]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                         names=["anchor_id", "place", "id", "score"])

    return search


def _score(cells: _Cells, part: list[tuple[int, int]], anchor: np.ndarray, key: int, label, found: _Best, same_label: bool) -> None:
    """Offers some cells' rows to one anchor."""
    at = np.concatenate([np.arange(a, b) for a, b in part])
    scores = cells.x[at] @ anchor
    fit = (scores >= found.need) & (scores <= found.most) & ((cells.labels[at] == label) == same_label) & (cells.ids[at] != key)
    if fit.any():
        found.add(scores[fit], cells.ids[at[fit]])


def _neighbours(anchors: DataFrame, rows: DataFrame, codebooks, wanted: int, same_label: bool) -> DataFrame:
    """The first ``wanted`` rows in each of the anchors' score windows: (anchor_id, place of the window, id, score, rank)."""
    spark = rows.sparkSession
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    shards = max(spark.sparkContext.defaultParallelism, -(-rows.count() // SHARD_ROWS))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    times = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    asked = anchors.select(times(shards).alias("shard"), spread(blocks).alias("block"), F.lit(0).alias("kind"), "id", "label", "vector", "lows", "highs")
    none = F.lit(None).cast("array<bigint>")
    held = rows.select(spread(shards).alias("shard"), times(blocks).alias("block"), F.lit(1).alias("kind"), "id", "label", "vector",
                       none.alias("lows"), none.alias("highs"))
    tasks = asked.unionByName(held).repartition(shards * blocks, "shard", "block").sortWithinPartitions("shard", "block", "kind")
    found = tasks.groupBy("shard", "block").applyInArrow(_search(codebooks, wanted, same_label), _FOUND)
    first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product of the resulting integers, exact below 2**53.  Higher scores
    come first, then smaller keys.  An anchor's positives are its first other rows
    of the same label.  For each of them, negatives are the first rows of other
    labels that score from ``low`` to ``high`` percent of the positive's score.

    Rows without a key, label or vector, or with a component that is null or not
    finite, take no part.  A shorter vector counts as filled up with zeros.
    Of several anchors with one key, the one with the smallest label and vector
    counts.  A repeated row is found each time.  A table without such rows, or
    with one label only, gives no result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    data = saved(usable.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), anchor.alias("anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    dimensions = data.agg(F.max(F.size("vector"))).first()[0] or 2
    sample = data.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    x = _matrix(sample, dimensions) if len(sample) else np.zeros((1, dimensions))
    half = (dimensions + 1) // 2
    codebooks = _codebook(x[:, :half]), _codebook(x[:, half:])

    every = F.array(F.lit(-2**62)), F.array(F.lit(2**62))
    anchors = data.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.label", "own.vector")
    own = saved(_neighbours(anchors.withColumns({"lows": every[0], "highs": every[1]}), data, codebooks, positives, True), "positives")
    # integer bounds of the window below each positive, by its rank
    scores = own.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda r: r["score"]).alias("scores"))
    windows = anchors.join(scores, "id").select(
        "id", "label", "vector", F.transform("scores", lambda s: F.ceil(s * low / F.lit(100).cast("decimal(3,0)"))).cast("array<bigint>").alias("lows"),
        F.transform("scores", lambda s: F.floor(s * high / F.lit(100).cast("decimal(3,0)"))).cast("array<bigint>").alias("highs"))
    others = _neighbours(windows, data, codebooks, negatives, False)
    return own.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("place")).join(
        others.select("anchor_id", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")),
        ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
