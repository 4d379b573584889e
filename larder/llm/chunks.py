"""Token ids of texts through a table of distinct chunks.

Where no token crosses from one chunk of a text into the next, the ids of a
text are the ids of its chunks in order.  The table encodes each distinct chunk
once and joins the ids back by position.  It is kept between the tasks of a
worker.  When it holds ``max_chunks`` it forgets those that were seen least, which
bounds its memory and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa


class ChunkTable(dict):
    """Chunk -> its number; ids of all chunks lie one after another in one array."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list], max_chunks: int = 1 << 19):
        super().__init__()
        self.split, self.encode_chunks, self.max_chunks = split, encode, max_chunks
        self.new: list[str] = []
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 15, np.int64)  # ends[k + 1]: where the ids of chunk k end
        self.seen = np.zeros(0, np.int64)
        self.filled = 0

    def _forget(self) -> None:
        """Keep the chunks seen more than once, and of these the more frequent half if they still fill half of the table."""
        often = self.seen > max(1, int(np.median(self.seen)) if np.count_nonzero(self.seen > 1) > self.max_chunks // 2 else 1)
        kept = [chunk for chunk, keep in zip(self, often.tolist()) if keep]
        begins, sizes = self.ends[:self.filled][often], np.diff(self.ends[:self.filled + 1])[often]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        self.ids[:len(ids)] = ids
        self.ends[:len(ends)] = ends
        self.seen, self.filled = self.seen[often] // 2, len(kept)
        self.clear()
        self.update(zip(kept, range(len(kept))))

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def _learn(self) -> None:
        if not self.new:
            return
        encoded = self.encode_chunks(self.new)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ends = self.ends[self.filled] + np.cumsum(sizes)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < self.filled + len(ends) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.ends[self.filled]:ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))
        self.ends[self.filled + 1:self.filled + 1 + len(ends)] = ends
        self.filled += len(ends)
        self.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin (texts + 1 values)."""
        if len(self) > self.max_chunks:
            self._forget()
        numbers, counts = [np.zeros(0, np.int64)], np.zeros(len(texts) + 1, np.int64)
        for k, text in enumerate(texts):
            chunks = self.split(text)
            numbers.append(np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks)))
            counts[k + 1] = len(chunks)
        self._learn()
        numbers = np.concatenate(numbers)
        seen = np.bincount(numbers, minlength=self.filled)
        seen[:len(self.seen)] += self.seen
        self.seen = seen
        begins = self.ends[numbers]
        sizes = self.ends[numbers + 1] - begins
        places = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begins - places[:-1], sizes) + np.arange(places[-1])
        return self.ids[at], places[np.cumsum(counts)]

    def encode_column(self, texts: pa.Array, characters: int = 1 << 20) -> pa.Array:
        """An array of id lists; a null text has no ids."""
        parts, some, size = [], [], 0
        for text in texts:
            text = text.as_py() or ""
            some.append(text)
            size += len(text)
            if size >= characters:
                parts.append(self.encode(some))
                some, size = [], 0
        parts.append(self.encode(some))
        starts = np.cumsum([0, *(len(ids) for ids, _ in parts)])
        offsets = np.concatenate([[0], *(o[1:] + s for (_, o), s in zip(parts, starts))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([ids for ids, _ in parts])))
