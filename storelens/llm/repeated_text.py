"""Remove text that occurs more than once anywhere in a corpus.

Sorting every suffix of a corpus would move hundreds of times its size. Equal
strings of ``length`` bytes contain the same locally smallest hash of
``SEED`` bytes, so only the suffixes at such anchors are sorted:

1. Anchors are grouped by their seed and by their whole surroundings.
   Surroundings that occur twice are repeated in full and need no sorting.
2. Of the rest, only one example of each surroundings is sent to its seed's
   group. There the text after the anchor, and the text before it read
   backwards, are sorted: multikey quicksort to a shallow depth, then blind
   tries for what still shares its beginning. Common prefixes of neighbours
   tell which strings around the anchor occur twice.
3. A seed with too many different surroundings for one task is split by longer
   strings: those that a block of neighbouring strings has in common. Only what
   differs within a block is sorted then.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus, settled
from storelens.llm.textarrays import BYTE_VALUES, SpanHash, TextBlock, blocks, mix

LENGTH = 400        # bytes
SEED = 128          # bytes; shorter common phrases make no group
SHALLOW = 32        # bytes sorted by multikey quicksort
BLOCK_BYTES = 1 << 18  # text whose anchors are found at once, so that its arrays fit the processor's cache
GROUP_LIMIT = 1_000  # different surroundings of a seed sorted in one task (0.7 MB)
STEPS = 64, 8, 1    # neighbouring strings in a block, where a seed has more surroundings


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each run of ``width`` values."""
    n = len(x) - width + 1
    fill = np.uint64(0) if best is np.maximum else ~np.uint64(0)
    padded = np.append(x, np.full(-len(x) % width, fill, np.uint64)).reshape(-1, width)
    before = best.accumulate(padded, axis=1).ravel()
    after = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(after[:n], before[width - 1:width - 1 + n])


def anchors(block: TextBlock, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Document, position, seed hash and hash of the surroundings of each anchor.

    An anchor has the smallest seed hash of some string of ``length`` bytes.
    """
    none = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    n = len(block.bytes)
    if n < length:
        return none
    spans, at = SpanHash(BYTE_VALUES[block.bytes]), np.arange(n - seed + 1)
    value = spans(at, at + seed)
    width = length - seed + 1
    least = _sliding(value, width, np.minimum)
    stop = np.repeat(block.offsets[1:], np.diff(block.offsets))
    least[np.arange(len(least)) + length > stop[:len(least)]] = 0  # strings end with their document
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == value)
    document = np.searchsorted(block.offsets, chosen, "right") - 1
    left = np.minimum(chosen - block.offsets[document], length - seed)
    right = np.minimum(block.offsets[document + 1] - chosen, length)
    around = mix(spans(chosen - left, chosen + right) + left.astype(np.uint64))
    return document, chosen - block.offsets[document], value[chosen], around


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _blind_trie(texts: list[bytes], which: list[int]) -> list[int]:
    """Sort texts with long common beginnings. Inner nodes hold only the place
    where their texts first differ; one full comparison per text finds its node."""
    root: list | tuple = [which[0]]  # a leaf lists equal texts; a node is (place, children by byte)
    for i in which[1:]:
        text, node = texts[i], root
        while isinstance(node, tuple):
            place, children = node
            byte = text[place] if place < len(text) else -1
            node = children.get(byte) or next(iter(children.values()))
        other = texts[node[0]]
        same = common_prefix(text, other)
        if same == len(text) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < same:
            parent, node = node, node[1][text[node[0]]]
        byte = text[same] if same < len(text) else -1
        if isinstance(node, tuple) and node[0] == same:
            node[1][byte] = [i]
            continue
        new = (same, {byte: [i], other[same] if same < len(other) else -1: node})
        if parent is None:
            root = new
        else:
            parent[1][text[parent[0]]] = new
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo.extend(node[1][b] for b in sorted(node[1], reverse=True))
        else:
            out.extend(node)
    return out


def deep_shallow_sort(texts: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """The order of the texts: multikey quicksort, eight bytes at a time, down
    to ``shallow`` bytes, then blind tries."""
    out, todo = [], [(list(range(len(texts))), 0)]
    while todo:
        which, depth = todo.pop()
        if len(which) < 2:
            out.extend(which)
        elif depth >= shallow:
            out.extend(_blind_trie(texts, which))
        else:
            parts = [texts[i][depth:depth + 8] for i in which]
            pivot = parts[len(parts) // 2]
            todo.append(([i for i, p in zip(which, parts) if p > pivot], depth))
            # a part cut short by the end of its text can't differ any more
            todo.append(([i for i, p in zip(which, parts) if p == pivot], depth + 8 if len(pivot) == 8 else shallow))
            todo.append(([i for i, p in zip(which, parts) if p < pivot], depth))
    return out


def _places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each text, and the common prefix of each rank with the one before."""
    order = deep_shallow_sort(texts)
    rank = np.empty(len(texts), np.int64)
    rank[order] = np.arange(len(texts))
    return rank, np.array([0, *(common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:]))])


def repeated_around(before: list[bytes], after: list[bytes], length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the range of bytes relative to it that is covered by strings
    which also occur around another of these anchors; an empty range if none does.

    All strings hold the anchor's seed, so they overlap and cover one range.
    ``before`` is read backwards.
    """
    (left, left_common), (right, right_common) = _places(before), _places(after)
    # a string starting o bytes before the anchor needs o common bytes there and length - o after it
    bounds = np.unique(np.concatenate([[0, length - seed + 1], left_common + 1, length - right_common]))
    bounds = bounds[(bounds >= 0) & (bounds <= length - seed + 1)]
    n, low = len(before), bounds[:-1, None]  # the groups are the same for o in [low, next bound)
    group = np.cumsum(left_common < low, axis=1)[:, left] * (n + 1) + np.cumsum(right_common < length - low, axis=1)[:, right]
    fits = (np.array([len(x) for x in before]) >= low) & (np.array([len(x) for x in after]) >= length - low)
    group = np.where(fits, group, -1 - np.arange(n))
    order = np.argsort(group, axis=1)
    group = np.take_along_axis(group, order, axis=1)
    equal = np.zeros((len(low), n + 1), bool)
    equal[:, 1:-1] = group[:, 1:] == group[:, :-1]
    found = np.empty((len(low), n), bool)
    np.put_along_axis(found, order, equal[:, 1:] | equal[:, :-1], axis=1)
    some, first, last = found.any(axis=0), found.argmax(axis=0), len(low) - found[::-1].argmax(axis=0)
    return np.where(some, 1 - bounds[last], 0), np.where(some, length - bounds[first], 0)


def _joined(batches, rows: int = 500):
    """Some surroundings at a time: their rows, span hashes of all their text, and
    each one's anchor in it with the bytes before and after."""
    for whole in batches:
        for start in range(0, len(whole), rows):
            batch = whole.slice(start, rows)
            before, after = batch.column("before").to_pylist(), batch.column("after").to_pylist()
            left, right = (np.array([len(x) for x in side], np.int64) for side in (before, after))
            text = np.frombuffer(b"".join(b[::-1] + a for b, a in zip(before, after)), np.uint8)
            yield batch, SpanHash(BYTE_VALUES[text]), np.cumsum(left + right) - right, left, right


def counted_ranges(examples: DataFrame, length: int, seed: int) -> DataFrame:
    """``repeated_around`` for seeds with any number of surroundings.

    Returns ``seed, around, low, high`` of the anchors with repeated strings. The
    strings around an anchor form blocks of neighbours, and equal strings share
    the bytes that all strings of their block have in common. Surroundings with
    those bytes form a group; the same bytes in a whole block count as one, as
    they are repeated in full. What differs in a group is short, so that many
    more fit one task, where they are sorted. A group that is still too large is
    split into narrower blocks, in the end of one string each.
    """
    span, block = length - seed, ["seed", "low", "string"]
    start, found = -F.col("low"), []
    todo, width = examples.withColumn("low", F.lit(0)), span + 1
    for step in STEPS:
        rows = settled(todo.mapInArrow(_block_strings(length, span, width, step), _BLOCK))
        kinds = settled(rows.groupBy(*block, "whole").agg(F.count("*").alias("n"), F.min("around").alias("around")))
        found.append(rows.join(kinds.where("n > 1").select("seed", "low", "whole"), ["seed", "low", "whole"])
                     .select("seed", "around", F.col("first").alias("low"), F.col("last").alias("high")))
        several = kinds.groupBy(block).agg(F.count("*").alias("kinds")).where("kinds > 1")
        several = settled(kinds.join(several, block).select("seed", "around", "low", "string", "kinds"))
        fits = F.col("kinds") <= GROUP_LIMIT * (length + span) // (2 * step)  # as many bytes as with whole surroundings
        size = F.least(F.lit(step - 1), span - start)
        found.append(examples.join(several.where(fits), ["seed", "around"]).select(
            "seed", "around", "low", "string", F.substring("before", start + 1, size).alias("before"),
            F.substring("after", length - start - size + 1, size).alias("after"))
            .groupBy(block).applyInArrow(_compare_block(length, span, step), "seed long, around long, low int, high int"))
        larger = settled(several.where(~fits).select("seed", "around", "low", "string"))
        if larger.isEmpty():
            break
        todo, width = examples.join(larger.drop("string"), ["seed", "around"]), step
    return reduce(DataFrame.unionByName, found).groupBy("seed", "around").agg(F.min("low").alias("low"), F.max("high").alias("high"))


_BLOCK = "seed long, around long, low int, string long, whole long, first int, last int"


def _block_strings(length: int, span: int, width: int, step: int):
    """Cut ``width`` strings around each anchor, from ``low`` backwards, into blocks of ``step``.

    ``string`` stands for what a block's strings have in common, ``whole`` for all
    their bytes, from ``first`` to ``last``."""
    def cut(batches):
        for batch, spans, anchor, left, right in _joined(batches):
            part = np.arange(0, width, step)  # bytes before the anchor in a block's first string
            which = np.repeat(np.arange(len(batch)), len(part))
            start = np.tile(part, len(batch)) - batch.column("low").to_numpy(zero_copy_only=False)[which]
            stop = np.minimum(start + step - 1, span)
            near, far = np.maximum(start, length - right[which]), np.minimum(stop, left[which])  # what the text holds
            held = near <= far
            which, start, stop, near, far = (x[held] for x in (which, start, stop, near, far))
            at, row = anchor[which], pa.array(which)
            string, whole = spans(at - start, at + length - stop), mix(spans(at - far, at + length - near) + far.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("seed").take(row), batch.column("around").take(row), pa.array(-start, pa.int32()),
                 pa.array(string.view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(-far, pa.int32()), pa.array(length - near, pa.int32())],
                names=["seed", "around", "low", "string", "whole", "first", "last"])
    return cut


def _compare_block(length: int, span: int, step: int):
    """``repeated_around`` for surroundings that differ only at both ends of a block's strings."""
    def compare(table: pa.Table) -> pa.Table:
        start = -table["low"][0].as_py()
        size = min(step - 1, span - start)
        low, high = repeated_around(table["before"].to_pylist(), table["after"].to_pylist(), size, 0)
        some = pa.table({"seed": table["seed"], "around": table["around"], "low": pa.array(low - start, pa.int32()),
                         "high": pa.array(high + length - start - size, pa.int32())})
        return some.filter(pa.array(low < high))
    return compare


_ANCHOR = "text_key long, place int, seed long, around long"


def remove_repeated(documents: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept`` to the documents.

    Each byte inside a string of ``length`` bytes that also starts anywhere
    else, in the same document or another, is removed; ``kept`` is what is left,
    as binary. Strings are judged on the input and never cross documents. A
    null text is an empty one; texts shorter than ``length`` lose nothing.
    Existing columns of these names are replaced.
    """
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "kept", "text_key").withColumn("text_key", F.xxhash64("text"))

    def mark(batches):
        for batch, block in blocks(batches, limit=BLOCK_BYTES):
            document, place, value, around = anchors(block, length, seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(document)), pa.array(place, pa.int32()),
                 pa.array(value.view(np.int64)), pa.array(around.view(np.int64))], names=["text_key", "place", "seed", "around"])

    marked = settled(documents.select("text_key", "text").where(F.octet_length("text") >= length).mapInArrow(mark, _ANCHOR))
    # most seeds occur once, and so do all strings around them
    twice = settled(marked.groupBy("seed").agg(F.count("*").alias("times")).where("times > 1").select("seed"))
    marked = settled(marked.join(twice, "seed"))
    found = settled(marked.groupBy("seed", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "place")).alias("example")))
    shared = settled(found.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    wanted = found.join(shared, "seed").select("example.*", "seed", "around", "kinds")
    per_text = settled(wanted.groupBy("text_key").agg(F.collect_list(F.struct("place", "seed", "around", "kinds")).alias("wanted")))
    one_each = documents.select("text_key", "text").join(per_text, "text_key")

    def cut(batches):
        for batch, block in blocks(batches):
            data, out = block.bytes.tobytes(), []
            for wanted, start, stop in zip(batch.column("wanted").to_pylist(), block.offsets.tolist(), block.offsets[1:].tolist()):
                for w in wanted:
                    at = start + w["place"]
                    out.append((w["seed"], w["around"], w["kinds"], data[max(start, at - length + seed):at][::-1],
                                data[at:min(stop, at + length)]))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CUT.types)], names=_CUT.names)

    # copies of a text give the same examples
    examples = settled(one_each.mapInArrow(cut, "seed long, around long, kinds long, before binary, after binary")
                       .dropDuplicates(["seed", "around"]))

    def compare(table: pa.Table) -> pa.Table:
        low, high = repeated_around(table["before"].to_pylist(), table["after"].to_pylist(), length, seed)
        some = pa.table({"seed": table["seed"], "around": table["around"],
                         "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32())})
        return some.filter(pa.array(low < high))

    once, span = F.col("n") == 1, "seed long, around long, low int, high int"
    compared = examples.where(F.col("kinds") <= GROUP_LIMIT).groupBy("seed").applyInArrow(compare, span)
    counted = counted_ranges(examples.where(F.col("kinds") > GROUP_LIMIT), length, seed)
    whole = found.where(~once).select("seed", "around", F.lit(seed - length).alias("low"), F.lit(length).alias("high"))
    repeated = settled(whole.unionByName(compared.unionByName(counted).join(
        found.where(once).select("seed", "around"), ["seed", "around"], "leftsemi")))
    spans = settled(marked.join(repeated, ["seed", "around"])
                    .select("text_key", (F.col("place") + F.col("low")).alias("low"), (F.col("place") + F.col("high")).alias("high"))
                    .distinct().groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("found")))

    def remove(batches):
        for batch, block in blocks(batches):
            found = batch.column("found")
            document = np.repeat(np.arange(len(block)), pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False))
            start, stop = block.offsets[document], block.offsets[document + 1]
            low, high = (side.to_numpy(zero_copy_only=False) for side in found.flatten().flatten())
            low, high = np.maximum(start + low, start), np.minimum(start + high, stop)
            held, n = high - low >= length, len(block.bytes) + 1
            gone = np.cumsum(np.bincount(low[held], minlength=n) - np.bincount(high[held], minlength=n))[:-1] > 0
            hit, rows = set(document.tolist()), []
            for i, (start, stop) in enumerate(zip(block.offsets.tolist(), block.offsets[1:].tolist())):
                data = block.bytes[start:stop]
                if i not in hit:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                out = gone[start:stop]
                rows.append((len(data), int(out.sum()), int(out[0]) + int((out[1:] & ~out[:-1]).sum()), data[~out].tobytes()))
            names = [n for n in batch.schema.names if n not in ("found", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),)))],
                names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.join(spans, "text_key", "left")
    zero = F.lit(0).cast("long")
    schema = joined.drop("found", "text_key").select("*", zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
                                                     F.lit(b"").alias("kept")).schema
    return joined.mapInArrow(remove, schema)


_CUT = pa.schema([("seed", pa.int64()), ("around", pa.int64()), ("kinds", pa.int64()),
                  ("before", pa.binary()), ("after", pa.binary())])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated, and the rest with a checksum.

    The rest is binary, as a removed passage may begin or end within a character.
    """
    return remove_repeated(read_corpus(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept")
