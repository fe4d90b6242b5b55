"""Find benchmark passages in a training corpus.

The benchmark's windows of normalised words become a hash set that is sent to
every task. Tasks slide the same windows over whole documents and confirm each
hit word by word. A benchmark over the size bound is sent in blocks, one pass
over the corpus each, so a task never holds more than one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus
from storelens.llm.textarrays import LOWER, SpanHash, TextBlock, blocks, byte_class
from storelens.session import checkpoint_root

WINDOW = 13              # words
BLOCK_BYTES = 16 << 20   # benchmark text sent to the tasks at once
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))  # in lower case

_SPAN = "struct<first:int,last:int,start:int,stop:int>"
_TABLE_BITS = 22


class WindowSet:
    """The windows of some benchmark items, looked up by hash."""

    def __init__(self, items: list[str], texts: list[str], window: int):
        block = TextBlock(pa.array(texts, pa.string()))
        words = block.words(WORD_BYTES, LOWER[block.bytes])
        self.items, self.words = items, words.hashes()
        count = words.counts()
        length = np.minimum(count, window)
        per_item = np.where(count > 0, count - length + 1, 0)
        item = np.repeat(np.arange(len(items)), per_item)
        start = words.first[item] + np.arange(len(item)) - (np.cumsum(per_item) - per_item)[item]
        hashes = SpanHash(self.words)(start, start + length[item])
        order = np.argsort(hashes, kind="stable")
        self.item = item[order]  # of each window; equal windows lie together
        self.hashes, first = np.unique(hashes[order], return_index=True)
        self.bounds = np.append(first, len(order))
        self.start = start[order][first]
        self.lengths = np.unique(length[count > 0])
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def find(self, words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and window number of each confirmed hit."""
        spans, found = SpanHash(hashes), []
        stop = np.repeat(words.first[1:], words.counts())
        for length in self.lengths:
            start = np.flatnonzero(np.arange(len(hashes)) + length <= stop)
            key = spans(start, start + length)
            maybe = self.table[key >> np.uint64(64 - _TABLE_BITS)]
            start, key = start[maybe], key[maybe]
            at = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
            same = self.hashes[at] == key
            start, at = start[same], at[same]
            inside = self.start[at][:, None] + np.arange(length)
            real = (inside < len(self.words)).all(axis=1)
            real &= (self.words[np.minimum(inside, len(self.words) - 1)]
                     == hashes[start[:, None] + np.arange(length)]).all(axis=1)
            found.append((start[real], np.full(real.sum(), length), at[real]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _scan(windows: WindowSet, block: TextBlock) -> tuple[np.ndarray, list, list]:
    """Words, spans of hit words and items with hits, for each document."""
    words = block.words(WORD_BYTES, LOWER[block.bytes])
    spans, items = [[] for _ in range(len(block))], [[] for _ in range(len(block))]
    start, length, window = windows.find(words, words.hashes())
    if len(start):
        document = np.searchsorted(words.first, start, "right") - 1
        edge = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)
        hit = np.cumsum(edge[:-1]) > 0
        first, last = hit.copy(), hit.copy()
        borders = words.first[(words.first > 0) & (words.first < len(hit))]
        first[1:] &= ~hit[:-1]
        last[:-1] &= ~hit[1:]
        first[borders], last[borders - 1] = hit[borders], hit[borders - 1]
        for a, b in zip(np.flatnonzero(first), np.flatnonzero(last)):
            d = int(np.searchsorted(words.first, a, "right")) - 1
            spans[d].append({"first": int(a - words.first[d]), "last": int(b - words.first[d]),
                             "start": int(words.start[a] - block.offsets[d]),
                             "stop": int(words.end[b] - block.offsets[d])})
        for d, w in np.unique(np.stack([document, window]), axis=1).T:
            items[d].extend(windows.item[windows.bounds[w]:windows.bounds[w + 1]])
    return words.counts(), spans, [sorted({windows.items[i] for i in x}) for x in items]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to each document.

    Words are runs of letters and digits (any non-ASCII byte counts as one),
    with A-Z in lower case. ``benchmark`` has ``item_id`` and ``text``; an item
    of fewer words than a window is one window. ``hit_items`` holds the sorted
    ids, as strings, of items with a window in the document. ``hit_spans``
    holds runs of words covered by such windows: first and last word, start
    and stop byte. A null or empty text has no words and no hits, and an empty
    benchmark hits nothing. Other columns are kept; columns with those three
    names are replaced.
    """
    spark = documents.sparkSession
    out = documents.drop("n_words", "hit_spans", "hit_items")
    names = out.columns
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .where(F.length("text") > 0)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    empty = [F.lit(None).cast("int").alias("n_words"), F.array().cast(f"array<{_SPAN}>").alias("hit_spans"),
             F.array().cast("array<string>").alias("hit_items")]
    for i in range(n):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()  # about block_bytes
        sent = spark.sparkContext.broadcast(([r.item_id for r in part], [r.text for r in part]))

        def scan(batches, sent=sent):
            windows = WindowSet(*sent.value, window)
            for batch, block in blocks(batches):
                count, spans, items = _scan(windows, block)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(count, pa.int32()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
                    names=[*batch.schema.names, "n_words", "spans", "items"])

        earlier = out if i else out.select("*", *empty)
        schema = earlier.drop("n_words").select("*", *[c.alias(a) for c, a in zip(
            [F.lit(0), *empty[1:]], ["n_words", "spans", "items"])]).schema
        out = earlier.drop("n_words").mapInArrow(scan, schema).select(
            *names, "n_words", F.concat("hit_spans", "spans").alias("hit_spans"),
            F.array_sort(F.array_union("hit_items", "items")).alias("hit_items"))
        if i + 1 < n:  # else every block would be in one task's memory
            checkpoint_root(spark)
            out = out.checkpoint()
    return out.withColumn("hit_spans", _merged(F.col("hit_spans"))) if n > 1 else out


_SPANS = pa.list_(pa.struct([(x, pa.int32()) for x in ("first", "last", "start", "stop")]))


def _merged(spans: Column) -> Column:
    """Spans of several passes as disjoint runs."""
    def add(done: Column, span: Column) -> Column:
        top = F.try_element_at(done, F.lit(-1))
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"),
                          top["start"].alias("start"), F.greatest(top["stop"], span["stop"]).alias("stop"))
        touches = F.coalesce(span["first"] <= top["last"] + 1, F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{_SPAN}>"), add)


def hit_words(spans: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(spans: Column, n_words: Column) -> Column:
    """True when benchmark windows cover at least a twentieth of the words."""
    return (hit_words(spans) > 0) & (20 * hit_words(spans) >= n_words)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the hit spans cut out."""
    data = text.cast("binary")
    edges = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(F.transform(
        F.arrays_zip(edges.alias("a"), ends.alias("b")),
        lambda p: F.decode(F.substring(data, p["a"] + 1, p["b"] - p["a"]), "UTF-8")), ""))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items they
    come from, and whether it counts as contaminated."""
    found = find_benchmark(read_corpus(spark, folder).select("doc_id", "text"),
                           read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit_words(F.col("hit_spans")).alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("hit_spans"), F.col("n_words")).alias("contaminated"))
