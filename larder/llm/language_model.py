"""Log-probabilities of texts under a word model held as a weighted backoff automaton.

States are the word before (or a text's start).  A state has an arc for each
word seen after it in training, and a failure arc to the root, whose arcs are
all training words and one for any new word.  A text is scored in one pass from
left to right: each token takes the state's arc if there is one, else the
failure arc and the root's.

The automaton grows with the corpus and is never in one place.  Counters, one
for each range of hashes, add up the training counts of the n-grams that blocks
of documents send them, and answer each block with the counts of its own.  A
block thus gets just the arcs that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import words

#: Training occurrences of a state that weigh as much as the root's own estimate.
ROOT_WEIGHT = 100.0
#: Share of one occurrence that each training word gives up for new words.
DISCOUNT = 0.75
#: Words in a block of documents (besides one longer text).
BLOCK_WORDS = 1 << 22

_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
_EXCHANGE = "counter int, block bigint, kind int, ngrams binary, counts binary"
_DOCS, _WORDS, _PAIRS = 0, 1, 2
_SCORES = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it, as 48-bit numbers."""
    before = np.concatenate([[_START], tokens[:-1]])
    before[starts] = _START
    return words.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(16)


def _narrow(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _wide(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _cuts(hashes: np.ndarray, bits: int, counters: int) -> np.ndarray:
    """Where each counter's range of sorted ``bits``-bit hashes begins."""
    bounds = np.array([(k << bits) // counters for k in range(1, counters)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


def _ask(counters: int):
    """Sends each block's n-grams to the counters with how often its training documents hold them."""

    def ask(batches):
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            found = [words.word_hashes(d, r)[:2] for _, _, d, r in words.pieces(batch.column(1))]
            counts = np.concatenate([np.diff(r) for _, r in found] or [np.zeros(0, np.int64)])
            hashes = np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)])
            offsets = np.concatenate([[0], np.cumsum(counts)])
            held = np.array(batch.column(2).to_pylist(), bool)
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_WORDS, "right")) - 1)
                own = offsets[first:last + 1] - offsets[first]
                tokens = np.insert(hashes[offsets[first]:offsets[last]], own[1:], _END)
                sizes = np.diff(own) + 1
                starts = np.cumsum(sizes) - sizes
                trained = np.repeat(~held[first:last], sizes)
                key = part << 32 | number
                number += 1
                known, place = np.unique(tokens, return_inverse=True)
                docs = pa.table({"doc_id": batch.column(0).slice(first, last - first), "held": held[first:last], "size": sizes})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, docs.schema) as out:
                    out.write_table(docs)
                places = np.ascontiguousarray(place.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]).tobytes() \
                    if len(known) < 1 << 24 else place.astype("<u4").tobytes()
                rows = [(key % counters, key, _DOCS, sink.getvalue().to_pybytes(), b""),
                        (key % counters, key, _DOCS, b"", places)]
                pairs, of = np.unique(_pairs(tokens, starts), return_inverse=True)
                for kind, grams, at, bits in ((_WORDS, known, place, 64), (_PAIRS, pairs, of, 48)):
                    n = np.bincount(at[trained], minlength=len(grams)).astype("<u4")
                    cuts = _cuts(grams, bits, counters)
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append((k, key, kind, grams[a:b].astype("<u8").tobytes() if kind == _WORDS else _narrow(grams[a:b]), n[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["counter", "block", "kind", "ngrams", "counts"])
                first = last

    return ask


def _totals_as_bytes(totals: np.ndarray) -> bytes:
    """Counts over all texts in 4 bytes each, or in 8 if one needs them; the last byte says which."""
    width = 4 if totals.max(initial=0) < 1 << 32 else 8
    return totals.astype(f"<u{width}").tobytes() + bytes([width])


def _bytes_as_totals(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[-1]}", len(data) // data[-1])


def _count(table: pa.Table) -> pa.Table:
    """Answers each block with the training counts of its n-grams, and with the number of words here and their sum."""
    kinds, grams, counts = (table[c].to_pylist() for c in ("kind", "ngrams", "counts"))
    for kind in (_WORDS, _PAIRS):
        asked = [i for i, k in enumerate(kinds) if k == kind]
        if not asked:
            continue
        every = [np.frombuffer(grams[i], "<u8") if kind == _WORDS else _wide(grams[i]) for i in asked]
        known, place = np.unique(np.concatenate(every), return_inverse=True)
        totals = np.bincount(place, np.concatenate([np.frombuffer(counts[i], "<u4") for i in asked]), len(known)).astype(np.int64)
        sums = np.array([np.count_nonzero(totals), totals.sum()], "<i8").tobytes() if kind == _WORDS else b""
        at = 0
        for i, own in zip(asked, every):
            grams[i] = grams[i] + sums if kind == _WORDS else b""
            counts[i] = _totals_as_bytes(totals[place[at:at + len(own)]])
            at += len(own)
    return pa.table([table["counter"], table["block"], table["kind"], pa.array(grams, pa.binary()), pa.array(counts, pa.binary())],
                    names=table.column_names)


def _score(table: pa.Table) -> pa.Table:
    """Builds the part of the automaton that a block's texts can reach, and runs them through it."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("kind", "counter", "ngrams", "counts"))), key=lambda r: r[:2])
    own = [r for r in rows if r[0] == _DOCS]
    docs = pa.ipc.open_stream(next(r[2] for r in own if not r[3])).read_all()
    places = next(r[3] for r in own if r[3])
    sizes = docs["size"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    width = len(places) // int(sizes.sum())
    place = np.zeros((int(sizes.sum()), 4), np.uint8)
    place[:, :width] = np.frombuffer(places, np.uint8).reshape(-1, width)
    place = place.view("<u4").ravel()
    answers = [[r for r in rows if r[0] == kind] for kind in (_WORDS, _PAIRS)]
    n_word, n_pair = (np.concatenate([_bytes_as_totals(r[3]) for r in a]).astype(float) for a in answers)
    known = np.concatenate([np.frombuffer(r[2], "<u8")[:-2] for r in answers[0]])
    distinct, total = np.sum([np.frombuffer(r[2], "<i8")[-2:] for r in answers[0]], axis=0)
    _, of = np.unique(_pairs(known[place], starts), return_inverse=True)
    n_texts = n_word[np.searchsorted(known, _END)]

    # the root: an arc for each training word, and one for all new words together
    new = (DISCOUNT * distinct + 1) / (total + 1)
    root = np.where(n_word > 0, (n_word - DISCOUNT) / (total + 1), new)
    # the state before each token, its failure arc and its arc for the token
    visits = np.concatenate([[0.0], n_word[place[:-1]]])
    visits[starts] = n_texts
    fail = ROOT_WEIGHT / (visits + ROOT_WEIGHT)
    seen = n_pair[of]
    arc = (seen + ROOT_WEIGHT * root[place]) / (visits + ROOT_WEIGHT)
    step = np.log10(np.where(seen > 0, arc, fail * root[place]))
    base = np.log10((n_word[place] + 1) / (total + distinct + 1))
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": docs["held"], "n_tokens": sizes,
        "n_known": np.add.reduceat((n_word[place] > 0).astype(np.int64), starts), "train_tokens": np.full(len(sizes), int(total)),
        "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(step, starts)})


def scored(docs: DataFrame, held_out: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Scores of every row's whole text, by a model of the rows whose ``held_out`` is false.

    Returns the key, ``held_out``, the number of tokens (words and one end),
    how many of them training has, the training tokens, the text's log10
    probability by smoothed word counts alone, and by the automaton.  A null
    text is empty and has its end only; a null ``held_out`` counts as false.
    """
    counters = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.col(text), F.coalesce(F.col(held_out), F.lit(False)))
    return rows.mapInArrow(_ask(counters), _EXCHANGE).groupBy("counter").applyInArrow(_count, _EXCHANGE).groupBy("block").applyInArrow(
        _score, f"doc_id {key_type}, {_SCORES}")
