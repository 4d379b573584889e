"""Find passages of test texts in documents with suffix arrays of the documents.

Each task sorts the word suffixes of its documents (a suffix array) and
binary-searches every test suffix in it.  A test suffix occurs where its first
``window`` words do; a test text with fewer words is searched whole.  Suffixes
that begin with words no test text holds can't match and are left out of the
array, so it stays small.  No document is shuffled.

Test texts travel to the tasks in blocks of bounded size; with more than one
block the documents pass through one search after another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import words

#: Words that must match at least; shorter test texts are searched whole.
WINDOW = 10
#: Most bytes of test text that one broadcast block holds (besides one oversized text).
BLOCK_BYTES = 32 << 20

OVERLAP_TYPE = (
    "struct<n_words: bigint, hits: array<struct<start: int, end: int>>, items: array<string>, "
    "passages: array<struct<item: string, item_word: int, doc_word: int, n_words: int>>>"
)
_HIT = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_PASSAGE = pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])


def _keys(hashes: np.ndarray, at: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` word hashes from each position as byte strings that sort word by word."""
    out = np.zeros((len(at), width), ">u8")
    for j in range(width):
        inside = at + j < ends
        out[inside, j] = hashes[(at + j)[inside]]
    return out.view(f"S{8 * width}").ravel()


def _lead(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    total = hashes[at]
    for j in range(1, n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + j]
    return total


class TestSuffixes:
    """The distinct windows of a block of test texts, ready for searching."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        self.window = window
        found = [words.word_hashes(d, r, words.LETTERS) for _, _, d, r in words.pieces(pa.array(texts, pa.string()), 1 << 62)]
        hashes, rows = (found[0][0], found[0][1]) if found else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
        counts = np.diff(rows)
        size = np.minimum(counts, window)
        starts = np.where(counts > 0, counts - size + 1, 0)
        item = np.repeat(np.arange(len(counts)), starts)
        at = np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts - rows[:-1], starts)
        self.lead = int(min(3, size[size > 0].min())) if len(at) else 1
        lengths = size[item]
        keys = _keys(hashes, at, at + lengths, window)
        self.keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        self.lengths, self.item, self.item_word = lengths[first], item[first], (at - rows[item])[first]
        self.ids = np.array([None if i is None else str(i) for i in ids], object)
        self.leads = _lead(hashes, at[first], self.lead)
        self.known_leads = np.unique(self.leads)
        order = np.argsort(inverse, kind="stable")  # the items of each window
        self.items_of = item[order]
        # places of item words, with a gap between items so that no match runs on into the next
        self.item_starts = rows[:-1] + np.arange(len(counts))
        self.places_of = (at + item)[order]
        self.items_from = np.concatenate([[0], np.cumsum(np.bincount(inverse, minlength=len(first)))])
        top = self.keys.astype(f"S{8 * window}").view(np.uint8).reshape(-1, 8 * window).copy()
        top[np.arange(8 * window) >= 8 * self.lengths[:, None]] = 255
        self.above = top.view(f"S{8 * window}").ravel()

    def search(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document word, window) of every occurrence, by document word."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        n = len(hashes) - self.lead + 1
        if n <= 0 or not len(self.keys):
            return none
        lead = _lead(hashes, np.arange(n), self.lead)
        near = np.minimum(np.searchsorted(self.known_leads, lead), len(self.known_leads) - 1)
        at = np.flatnonzero(self.known_leads[near] == lead)
        if not len(at):
            return none
        row = np.searchsorted(rows, at, "right")
        keys = _keys(hashes, at, rows[row], self.window)
        suffixes = np.argsort(keys, kind="stable")
        keys = keys[suffixes]
        tests = np.flatnonzero(np.isin(self.leads, lead[at]))
        low = np.searchsorted(keys, self.keys[tests], "left")
        high = np.searchsorted(keys, self.above[tests], "right")
        tests, low, sizes = tests[high > low], low[high > low], (high - low)[high > low]
        spots = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        spots, tests = at[suffixes[spots]], np.repeat(tests, sizes)
        order = np.lexsort((-self.lengths[tests], spots))
        return spots[order], tests[order]

    def matches(self, spots: np.ndarray, tests: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int]]:
        """(first document word, end, place of the first item word) of verbatim matches, each as long as it gets.

        All places where a window stands in the items are followed from word to
        word.  Of the matches that end at the same word only the longest counts,
        and only if no longer one goes on.
        """
        found = []
        last, at, since = (-1, -1), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def close(begun: int | None) -> None:
            if len(at) and (begun is None or since.min() < begun):
                longest = int(since.argmin())
                start = int(since[longest])
                found.append((start, last[1] + self.window, int(at[longest]) - (last[1] - start)))

        for doc, spot, test in zip(row.tolist(), spots.tolist(), tests.tolist()):
            here = self.places_of[self.items_from[test]:self.items_from[test + 1]]
            if self.lengths[test] < self.window:  # a short item, searched whole
                found.append((spot, spot + int(self.lengths[test]), int(here[0])))
                continue
            begun = np.full(len(here), spot)
            if (doc, spot - 1) == last:
                near = np.minimum(np.searchsorted(at, here - 1), len(at) - 1)
                goes_on = at[near] == here - 1
                begun[goes_on] = since[near[goes_on]]
            close(int(begun.min()))
            last, at, since = (doc, spot), here, begun
        close(None)
        return found

    def overlaps(self, texts: pa.Array, before: pa.Array | None = None) -> pa.Array:
        """An OVERLAP_TYPE value for each text, joined with what earlier blocks have found."""
        n_words, hits, items, passages = [], [], [], []
        for first, last, data, offsets in words.pieces(texts):
            hashes, rows, _ = words.word_hashes(data, offsets, words.LETTERS)
            n_words.append(np.diff(rows))
            spots, tests = self.search(hashes, rows)
            hits += [[] for _ in range(last - first)]
            items += [[] for _ in range(last - first)]
            passages += [[] for _ in range(last - first)]
            if not len(spots):
                continue
            cover = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(cover, spots, 1)
            np.add.at(cover, spots + self.lengths[tests], -1)
            inside = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
            # a hit that ends with its document and one that begins the next stay apart
            cuts = np.unique(np.concatenate([np.flatnonzero(inside[1:] != inside[:-1]), rows[(rows > 0) & (rows < len(hashes))]]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if inside[a + 1]:
                    row = int(np.searchsorted(rows, a, "right")) - 1
                    hits[first + row].append({"start": a - int(rows[row]), "end": b - int(rows[row])})
            row = np.searchsorted(rows, spots, "right") - 1
            for pair in np.unique(np.stack([row, tests]), axis=1).T.tolist():
                items[first + pair[0]].extend(self.ids[self.items_of[self.items_from[pair[1]]:self.items_from[pair[1] + 1]]])
            for start, end, place in self.matches(spots, tests, row):
                item, doc = int(np.searchsorted(self.item_starts, place, "right")) - 1, int(np.searchsorted(rows, start, "right")) - 1
                passages[first + doc].append({"item": self.ids[item], "item_word": int(place - self.item_starts[item]),
                                              "doc_word": int(start - rows[doc]), "n_words": int(end - start)})
        if before is not None:
            for i, old in enumerate(before.to_pylist()):
                hits[i] = _joined(hits[i] + old["hits"])
                items[i] += old["items"]
                passages[i] += old["passages"]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(hits, pa.list_(_HIT)),
             pa.array([sorted({x for x in i if x is not None}) for i in items], pa.list_(pa.string())),
             pa.array([_longest(p) for p in passages], pa.list_(_PASSAGE))],
            names=["n_words", "hits", "items", "passages"])


def _longest(passages: list[dict]) -> list[dict]:
    """The passages that lie in no other one, by document word."""
    out: list[dict] = []
    for p in sorted(passages, key=lambda p: (p["doc_word"], -p["n_words"])):
        if not out or p["doc_word"] + p["n_words"] > out[-1]["doc_word"] + out[-1]["n_words"]:
            out.append(p)
    return out


def _joined(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def with_overlap(docs: DataFrame, tests: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                 text: str = "text", item_id: str = "item_id", item_text: str = "text", into: str = "overlap") -> DataFrame:
    """Documents with a column of what test texts they hold.

    ``into`` gets the number of words, the word ranges that lie in any
    occurrence of a window, the sorted distinct ids of the test texts with an
    occurring window, and the longest verbatim passages with their places: all
    that lie in no longer one, each with one item that holds it; a column of that name is replaced.  A null text has no words.  A test text
    without words is never found; one without an id counts for the ranges only.
    """
    tests = tests.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    out, found = docs, None
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        suffixes = docs.sparkSession.sparkContext.broadcast(TestSuffixes([r.id for r in rows], [r.text for r in rows], window))
        if found is None:
            search = F.arrow_udf(lambda t, s=suffixes: s.value.overlaps(t), OVERLAP_TYPE)
            found = search(F.col(text))
        else:
            search = F.arrow_udf(lambda t, b, s=suffixes: s.value.overlaps(t, b), OVERLAP_TYPE)
            found = search(F.col(text), F.col(into))
        out = out.withColumn(into, found)
    return out


def hit_words(overlap: Column) -> Column:
    """How many words of a document lie in an occurrence of a test window."""
    return F.aggregate(overlap["hits"], F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])


def without_tests(docs: DataFrame, tests: DataFrame, window: int = WINDOW, **columns) -> DataFrame:
    """The documents that hold no window of any test text, with their own columns."""
    name = "_overlap"
    while name in docs.columns:
        name = f"_{name}"
    return with_overlap(docs, tests, window, into=name, **columns).where(F.size(F.col(name)["hits"]) == 0).drop(name)
