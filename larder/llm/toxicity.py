"""Toxicity scores for texts whose abusive words may be disguised.

A noisy channel undoes the disguise: each token that may hide a known stem is a lattice of
readings (letters for digits and signs, letters repeated or spaced out), and
Viterbi decoding picks the likeliest one under a character trigram model of the
whole corpus.  The restored words are then scored by word stems learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents of each kind, chosen by a hash of their id, that the stems are learned from.
TRAIN_ROWS = 4000
#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.3

#: Letters that a digit or sign stands for.
READINGS = {"0": "o", "1": "il", "!": "il", "|": "il", "3": "e", "€": "e", "4": "a", "@": "a", "5": "s", "$": "s",
            "7": "t", "+": "t", "8": "b", "9": "g", "2": "z", "6": "g"}
SEPARATORS = " .-_*~'"
_EDGES = ".,;:?!\"()[]{}<>…«»“”„¡¿'"
_SKELETON = str.maketrans({**{k: v[0] for k, v in READINGS.items()}, "l": "i", **dict.fromkeys(SEPARATORS)})
_RUNS = re.compile(r"(.)\1+")
_SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")

# ---------------------------------------------------------------- character model

#: a-z, then the Latin-1 letters from U+00DF on, then one class for all other letters; 0 is a word's edge.
_OTHER = 60
_CLASSES = np.zeros(1 << 16, np.uint8)
_CLASSES[[i for i in range(1 << 16) if chr(i).isalpha()]] = _OTHER
_CLASSES[97:123] = np.arange(1, 27)
_CLASSES[0xDF:0x100] = np.arange(27, _OTHER)


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _CLASSES[np.minimum(codes, 0xFFFF)].astype(np.int64)


def _count_trigrams(batches):
    counts = np.zeros(1 << 18, np.int64)
    for batch in batches:
        texts = pc.utf8_lower(batch.column(0)).to_pylist()
        for first in range(0, len(texts), 100):
            c = _classes(" " + " ".join(t or "" for t in texts[first:first + 100]) + " ")
            before = np.where(c[1:-1] == 0, 0, c[:-2])
            keep = (c[1:-1] > 0) | (c[2:] > 0)
            counts += np.bincount(((before << 12) | (c[1:-1] << 6) | c[2:])[keep], minlength=1 << 18)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["trigram", "n"])


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """log P(letter | two before), as a 64 x 64 x 64 array counted over all documents.

    What reaches the driver is one number for each possible trigram of letter
    classes, however large the corpus.
    """
    rows = docs.select(F.col(text)).mapInArrow(_count_trigrams, "trigram bigint, n bigint").groupBy("trigram").agg(
        F.sum("n").alias("n")).toArrow()
    three = np.zeros(1 << 18)
    three[rows["trigram"].to_numpy()] = rows["n"].to_numpy()
    three = three.reshape(64, 64, 64)
    two, one = three.sum(0), three.sum((0, 1))
    p1 = (one + 0.5) / (one.sum() + 32)
    p2 = (two + 8 * p1) / (two.sum(1, keepdims=True) + 8)
    return np.log((three + 8 * p2) / (three.sum(2, keepdims=True) + 8)).astype(np.float32)


def restore(disguised: str, model: np.ndarray) -> str:
    """The likeliest plain text behind a disguised token or a row of spaced-out letters."""
    states = {(0, 0): (0.0, "")}
    last = ""
    for ch in disguised:
        if ch.isalpha():
            options = [(ch, -0.05)]
        elif ch in SEPARATORS:
            options = [("", -0.7)]
        else:
            options = []
        if ch == " ":
            options.append((" ", -0.7))
        options += [(letter, -1.0) for letter in READINGS.get(ch, "")]
        if ch == last or not options:
            options.append(("", -1.0))
        moved: dict = {}
        for (a, b), (score, text) in states.items():
            for letter, cost in options:
                c, total = b, score + cost
                if letter:
                    c = int(_CLASSES[min(ord(letter), 0xFFFF)])
                    total += float(model[a, b, c])
                state = (a, b) if not letter else (0, 0) if c == 0 else (b, c)
                if state not in moved or moved[state][0] < total:
                    moved[state] = (total, text + letter)
        states, last = moved, ch
    return max((score + float(model[a, b, 0]) * (b > 0), text) for (a, b), (score, text) in states.items())[1]


# ---------------------------------------------------------------- stems

class Stems(NamedTuple):
    """Word beginnings with the share of toxic documents among those that hold them."""

    weights: dict[str, float]
    rest: float  # the share among documents without any stem


_LENGTHS = range(3, 9)


def _one_of_each(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which documents are the first with their two smallest word hashes, on which near copies mostly agree."""
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    at = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    second = np.where((at + 1 < len(doc)) & (doc[np.minimum(at + 1, len(doc) - 1)] == doc[at]), hashes[np.minimum(at + 1, len(doc) - 1)], 0)
    return doc[at][np.unique(np.stack([hashes[at], second]), axis=1, return_index=True)[1]]


def learn_stems(docs_words: pa.Array, toxic: np.ndarray, clean_weight: float = 1.0, least: int = 5, sure: int = 20) -> Stems:
    """Stems that tell toxic documents from clean ones, found by covering the toxic ones greedily.

    Each round takes the stem that covers most of the toxic documents left
    and few clean ones, so words that only keep company with a stem found
    before are passed over.  Among equal stems the longest wins.  Stems that
    ``sure`` or more toxic documents and hardly any clean one hold are added
    whether or not others cover these documents.  Near copies count once.
    """
    codes = docs_words.flatten().dictionary_encode()
    words, of = pc.utf8_trim(codes.dictionary, characters=_EDGES), codes.indices.to_numpy()
    doc = np.repeat(np.arange(len(docs_words)), np.diff(docs_words.offsets.to_numpy()))
    counted = np.zeros(len(docs_words), bool)
    if len(doc):
        hashes = np.array([crc32(w.as_py().encode()) for w in codes.dictionary], np.int64)
        counted[_one_of_each(doc, hashes[of])] = True
    of, doc = of[counted[doc]], doc[counted[doc]]
    toxic = toxic & counted
    stems, held, clean, pairs = [], [], [], []
    for n in _LENGTHS:  # one length at a time, and only what may tell the kinds apart is kept
        long_enough = pc.greater_equal(pc.utf8_length(words), n).to_numpy(zero_copy_only=False)
        starts = pc.utf8_slice_codeunits(words, 0, n).dictionary_encode()
        both = np.unique((doc << 32 | starts.indices.to_numpy()[of])[long_enough[of]]) if len(doc) else np.zeros(0, np.int64)
        d, s = both >> 32, both & 0xFFFFFFFF
        size = len(starts.dictionary)
        own, other = np.bincount(s[toxic[d]], minlength=size), np.bincount(s[~toxic[d]], minlength=size)
        good = np.flatnonzero((own >= least) & (own > other * clean_weight))
        keep = toxic[d] & np.isin(s, good)
        pairs.append((d[keep], len(stems) + np.searchsorted(good, s[keep])))
        stems += [starts.dictionary[int(i)].as_py() for i in good]
        held.append(own[good])
        clean.append(other[good])
    d, s = (np.concatenate(c) for c in zip(*pairs))
    held, clean = np.concatenate(held), np.concatenate(clean)
    lengths = np.array([len(x) for x in stems])
    found, left = {}, toxic.copy()
    while len(s):
        value = np.bincount(s, minlength=len(stems)) - 2 * clean_weight * clean
        best = max(np.flatnonzero(value == value.max()), key=lambda i: lengths[i])
        if value[best] < least:
            break
        found[stems[best]] = float((held[best] + 0.5) / (held[best] + clean_weight * clean[best] + 1))
        left[d[s == best]] = False
        d, s = d[left[d]], s[left[d]]
    certain = np.flatnonzero((held >= sure) & (held >= 20 * clean_weight * clean))
    for i in sorted(certain, key=lambda i: (-held[i], -lengths[i])):
        if not any(stems[i].startswith(f) or f.startswith(stems[i]) for f in found):
            found[stems[i]] = float((held[i] + 0.5) / (held[i] + clean_weight * clean[i] + 1))
    rest = float((left.sum() + 0.1) / (left.sum() + clean_weight * (counted & ~toxic).sum() + 1))
    return Stems(found, rest)


class Scorer:
    """Scores whole texts; remembers the stems of the words it has met, up to a bounded number."""

    def __init__(self, stems: Stems, model: np.ndarray, max_words: int = 1 << 19):
        self.stems, self.model, self.max_words = stems, model, max_words
        self.skeletons = {self._skeleton(s) for s in stems.weights}
        self.lengths = sorted({len(s) for s in stems.weights})
        self.skeleton_lengths = sorted({len(s) for s in self.skeletons})
        self.known: dict[str, str | None] = {}

    @staticmethod
    def _skeleton(word: str) -> str:
        return _RUNS.sub(r"\1", word.translate(_SKELETON))

    def _plain(self, word: str) -> str | None:
        return next((word[:n] for n in self.lengths if word[:n] in self.stems.weights), None)

    def stem(self, token: str) -> str | None:
        """The stem that a token begins with, in plain or in disguise."""
        word = token.strip(_EDGES)
        found = self._plain(word)
        if found is None:
            bare = self._skeleton(token.strip(".,;:?\"()"))
            if any(bare[at:at + n] in self.skeletons for n in self.skeleton_lengths for at in (range(len(bare)) if " " in token else (0,))):
                restored = restore(token.strip(".,;:?\"()"), self.model)
                if " " in token:  # where the words begin is a guess
                    restored = restored.replace(" ", "")
                    return next((s for s in self.stems.weights if s in restored), None)
                found = self._plain(restored)
        return found

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        if len(self.known) > self.max_words:
            self.known.clear()
        tokens = set(text.split())
        tokens.update(m[0] for m in _SPACED_OUT.finditer(text))
        for token in tokens.difference(self.known):
            self.known[token] = self.stem(token)
        found = set(map(self.known.__getitem__, tokens))
        found.discard(None)
        return 1 - math.prod([1 - self.stems.rest, *(1 - self.stems.weights[s] for s in sorted(found))])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic",
        train_rows: int = TRAIN_ROWS) -> Scorer:
    """A scorer from the character model of all documents and at most ``2 * train_rows`` labelled ones.

    Rows without an id or a label don't count as labelled; without any toxic
    label every text scores low.
    """
    known = labels.select(F.col(doc_id).alias("id"), (F.col(toxic) == 1).alias("toxic")).dropna().groupBy("id").agg(
        F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(train_rows) for kind in (True, False)]
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen[0].unionAll(chosen[1])), "id")  # at most 2 * train_rows ids
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    rows = sample.select(words.alias("words"), "toxic").toArrow().combine_chunks()
    column = rows["words"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.string()))
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    weight = max(1.0, sizes.get(False, 0) / train_rows) / max(1.0, sizes.get(True, 0) / train_rows)
    stems = learn_stems(column, rows["toxic"].to_numpy().astype(bool), weight)
    return Scorer(stems, character_model(docs, text))


def with_toxicity(docs: DataFrame, scorer: Scorer, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Documents with a score from 0 to 1 in ``into``, which replaces a column of that name; a null text scores as ''."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    score = F.arrow_udf(lambda texts: pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64()), "double")
    return docs.withColumn(into, score(F.col(text)))
