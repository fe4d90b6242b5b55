"""Pack tokenised documents into training sequences.

Documents are tokenised where they lie; only the lengths of their pieces are
dealt to packing tasks. A task places each piece by the sum-of-squares rule:
into the open sequence, or a new one, that leaves the smallest sum of squared
counts of sequences per residual gap. This keeps gaps varied, so later pieces
find one that they fill.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus
from storelens.llm.textarrays import LOWER, TextBlock, Words, blocks
from storelens.session import checkpoint_root

SEQUENCE = 2048          # tokens
SEPARATOR = 0            # id after each document
PIECES_PER_TASK = 50_000
_CACHED_WORDS = 1_500_000

# Byte classes: 0 white space, 1 ASCII letters, 2 other ASCII, 3 what may belong to either
# neighbour (apostrophes of contractions, bytes of longer characters).
_CLASS = np.full(256, 2, np.uint8)
_CLASS[[9, 10, 13, 32]] = 0
_CLASS[97:123] = 1
_CLASS[39] = 3
_CLASS[128:] = 3


class Units(Words):
    """Stretches of text that the tokenizer treats on their own: it splits at
    white space and between letters and other characters anyway. What
    ``special`` matches, such as the name of a control token, is one unit."""

    def __init__(self, block: TextBlock, data: np.ndarray, special: re.Pattern[bytes]):
        kind = _CLASS[data]
        accented = np.flatnonzero(data[:-1] == 0xC3)  # Latin letters of two bytes, but for the signs × and ÷
        accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
        kind[accented] = kind[accented + 1] = 1
        super().__init__(block, np.arange(256) < 0, data)  # fields only
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] < 3) & (kind[:-1] < 3)
        cut[1:-1] |= (kind[1:] == 0) | (kind[:-1] == 0)
        for m in special.finditer(block.bytes):
            start, end = m.span()
            if np.searchsorted(block.offsets, start, "right") == np.searchsorted(block.offsets, end):  # within one document
                cut[start + 1:end] = False
                cut[[start, end]] = True
        cut[block.offsets] = True
        edges = np.flatnonzero(cut)
        solid = kind[edges[:-1]] > 0 if len(data) else np.zeros(0, bool)
        self.start, self.end = edges[:-1][solid], edges[1:][solid]
        self.first = np.searchsorted(self.start, block.offsets)


class CachedTokenizer:
    """Token ids of whole texts; each distinct unit is tokenised once.

    Texts of a corpus repeat their words, so most units come from the cache.
    It is emptied when it holds ``_CACHED_WORDS`` units.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        names = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(b"|".join(map(re.escape, names)) or b"(?!)")
        self._clear()

    def _clear(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._slot = np.zeros(0, np.int64)
        self._bounds, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        slots = len(self._bounds) - 1 + np.arange(len(ids))
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum([len(x) for x in ids]))
        self._ids = np.append(self._ids, np.fromiter((i for x in ids for i in x), np.uint32))
        order = np.argsort(hashes)
        at = np.searchsorted(self._known, hashes[order])
        self._known = np.insert(self._known, at, hashes[order])
        self._slot = np.insert(self._slot, at, slots[order])

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each document's begin."""
        data = LOWER[block.bytes]
        units = Units(block, data, self._special)
        if not len(units.start):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        unit, hashes = pd.factorize(units.hashes())
        example = np.empty(len(hashes), np.int64)
        example[unit] = np.arange(len(unit))
        if len(self._known) > _CACHED_WORDS:
            self._clear()
        at = np.searchsorted(self._known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != hashes[inside]
        if new.any():
            text = data.tobytes()
            self._learn(hashes[new], [text[a:b].decode("utf-8", "replace") for a, b in zip(
                units.start[example[new]], units.end[example[new]])])
            at = np.searchsorted(self._known, hashes)
        slot = self._slot[at][unit]
        count = self._bounds[slot + 1] - self._bounds[slot]
        ends = np.cumsum(count)
        ids = self._ids[np.repeat(self._bounds[slot] - ends + count, count) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[units.first]


def cut_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece of each document.

    A document is its token ids and then the separator; only one longer than
    ``length`` is cut. ``ids_crc32`` covers the ids as little-endian unsigned
    32-bit numbers. Null and empty texts are one separator.
    """
    def pieces(batches):
        encode = CachedTokenizer(tokenizer)
        for batch, block in blocks(batches):
            ids, bounds = encode(block)
            rows = []
            for i in range(len(block)):
                own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(SEPARATOR)).astype("<u4")
                rows += [(i, n, a, min(length, len(own) - a), zlib.crc32(own[a:a + length]))
                         for n, a in enumerate(range(0, len(own), length))]
            row, n, start, size, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(n, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def place(sizes: np.ndarray, length: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each size by the sum-of-squares rule, in the given order."""
    count = np.zeros(length + 1, np.int64)     # open sequences by gap
    opened: list[list[int]] = [[] for _ in range(length + 1)]
    sequence, offset, made = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # growth of the sum when a sequence of gap g gets the piece and has gap g - size
        growth = 2 * (count[:length + 1 - size] - count[size:]) + 2
        growth[0] -= 2 * count[0] + 1             # full sequences don't count
        growth[count[size:] == 0] = 1 << 60       # no such sequence
        growth[-1] = 2 * count[length - size] + 1 if size < length else 0  # a new one
        gap = int(growth.argmin()) + size
        if gap == length:
            at, made = made, made + 1
        else:
            at = opened[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = at, length - gap
        if gap > size:
            opened[gap - size].append(at)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, length: int = SEQUENCE, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces.

    Each task packs its own share of about ``per_task`` pieces, longest first,
    so at most a few sequences per task stay part-filled.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()  # texts are tokenised once
    tasks = max(1, round(pieces.count() / per_task))

    def assign(batches):
        batches = [b for b in batches if len(b)]
        if batches:
            whole = pa.Table.from_batches(batches)
            task = whole["_task"][0].as_py() << 32
            whole = whole.drop_columns(["_task"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            sequence, offset = place(whole["length"].to_numpy(), length)
            whole = whole.append_column("sequence_id", pa.array(task + sequence)) \
                .append_column("offset", pa.array(offset))
            yield from whole.to_batches()

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return pieces.repartition(tasks).withColumn("_task", F.spark_partition_id()).mapInArrow(assign, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents of the folder, packed into sequences of 2048 tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read; the default is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_pieces(read_corpus(spark, folder), tokenizer))
