"""Whole columns of text as flat numpy arrays, for use inside tasks.

A block of documents is one UTF-8 byte array plus the offset of each
document. Words and strings of words are hashed with prefix sums of a
polynomial, so a hash of any span costs one subtraction and one product, and
no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # text handled at once; a longer document is a block of its own

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes inside the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class SpanHash:
    """Hashes of any span ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        power, self._inverse = _power_tables(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:n], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(raw + (end - start).astype(np.uint64))


class TextBlock:
    """Some documents as one byte array; a null text is an empty one."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.bytes = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, is_word: np.ndarray, data: np.ndarray | None = None) -> Words:
        return Words(self, is_word, self.bytes if data is None else data)


class Words:
    """Maximal runs of word bytes; runs end at document borders."""

    def __init__(self, block: TextBlock, is_word: np.ndarray, data: np.ndarray):
        inside = is_word[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
        first[borders] = inside[borders]
        last[borders - 1] = inside[borders - 1]
        self.data = data
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        #: words of document i are from[i] to from[i + 1]
        self.first = np.searchsorted(self.start, block.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return SpanHash(BYTE_VALUES[self.data])(self.start, self.end)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and document of each run of ``size`` words; a document with
        fewer words, but not none, has one shingle of all its words."""
        count = self.counts()
        per_document = np.where(count >= size, count - size + 1, np.minimum(count, 1))
        document = np.repeat(np.arange(len(count)), per_document)
        before = np.cumsum(per_document) - per_document
        start = self.first[document] + np.arange(len(document)) - before[document]
        end = np.minimum(start + size, self.first[document + 1])
        return SpanHash(self.hashes())(start, end), document


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Slices of the batches whose text has at most ``limit`` bytes (or one row).

    Spark keeps its Python workers for later tasks, so memory that a task no
    longer needs goes back to the system at its end.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size.astype(np.int64)), 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            part = batch.slice(start, stop - start)
            yield part, TextBlock(part.column(column))
            start = stop
    release_memory()
