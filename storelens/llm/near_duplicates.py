"""Near-duplicate documents by MinHash bands and sequential Bayesian tests.

1. Texts with the same set of shingles collapse to one node, whatever their number.
2. Bands of MinHash values put similar nodes into common buckets. Each node is
   compared with the smallest node of its buckets, so a bucket of n nodes
   gives n - 1 comparisons.
3. A comparison reads both signatures batch by batch and stops when the
   chance that the similarity reaches the threshold falls below ``MISS``.
   What survives is confirmed on the full shingle sets.
4. Confirmed links form components. Buckets that still hold several
   components are compared across these, so no link between them is lost.
   Such a bucket is cut into blocks, and one task compares two blocks and
   returns only links that join components, never all pairs.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.corpus import read_corpus, settled
from storelens.llm.textarrays import LOWER, blocks, byte_class, mix

SHINGLE = 5             # words
SIMILARITY = 80         # per cent of the union
BANDS, ROWS = 32, 4     # a pair at the threshold misses all bands with probability 5e-8
BATCH = 16              # signature values compared between two tests
MISS = 1e-6             # chance of pruning a pair that reaches the threshold
STAR_ROUNDS = 4         # at most so many rounds of comparisons with one centre per bucket,
STAR_GAIN = 8           # and only while comparing all blocks would send so many times the rows
BLOCK = 256             # nodes of a bucket that one task compares with as many others
SKETCH = 1024           # smallest shingle hashes of a node held there; shorter texts are compared exactly
BROADCAST_ROWS = 2_000_000  # rows of two ids (32 MB) that may be sent to every task

WORD_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))
_FACTORS = np.random.default_rng(7).integers(0, 1 << 64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _column(kind: pa.DataType, width: int, data: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Fixed-width binary values for the valid rows, else null."""
    offsets = np.append(0, np.cumsum(valid * width)).astype(np.int32)
    return pa.Array.from_buffers(kind, len(valid), [pa.array(valid).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _sign(shingle: int):
    def sign(batches):
        for batch, block in blocks(batches):
            words = block.words(WORD_BYTES, LOWER[block.bytes])
            hashes, document = _sets(*words.shingles(shingle))
            size = np.bincount(document, minlength=len(block))
            full = size > 0
            starts = (np.cumsum(size) - size)[full]
            signature = np.zeros((full.sum(), BANDS * ROWS), np.uint32)
            key = np.zeros((full.sum(), 2), np.uint64)
            if full.any():
                for i, factor in enumerate(_FACTORS):
                    signature[:, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts)
                for i in range(2):
                    key[:, i] = np.add.reduceat(mix(hashes + np.uint64(i)), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), _column(pa.binary(), 16, key, full),
                 _column(pa.binary(), 4 * BANDS * ROWS, signature, full)],
                names=["id", "n_shingles", "set_key", "signature"])
    return sign


def _sets(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each document, sorted by document and hash."""
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], document[new]


def _shingle_sets(documents: DataFrame, shingle: int, most: int | None = None) -> DataFrame:
    """``shingles`` (the full set, or its ``most`` smallest, as hashes) in place of ``text``."""
    def collect(batches):
        for batch, block in blocks(batches):
            hashes, document = _sets(*block.words(WORD_BYTES, LOWER[block.bytes]).shingles(shingle))
            size = np.bincount(document, minlength=len(block))
            if most is not None:
                hashes = hashes[np.arange(len(hashes)) - (np.cumsum(size) - size)[document] < most]
                size = np.minimum(size, most)
            bounds = np.append(0, np.cumsum(size)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64)))
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), sets], names=[*rest, "shingles"])

    schema = documents.drop("text").select("*", F.array().cast("array<bigint>").alias("shingles")).schema
    return documents.mapInArrow(collect, schema)


@lru_cache
def least_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest matches in ``n`` compared values with which the similarity
    may still reach the threshold.

    With a flat prior, the posterior chance of a similarity above t after m
    matches in n values is that of at most m successes in n + 1 trials of chance t.
    """
    below, m = 0.0, -1
    while below < miss:
        m += 1
        below += exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m)
                     + m * log(similarity) + (n + 1 - m) * log(1 - similarity))
    return m


def _alive(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: int, miss: float) -> np.ndarray:
    """Positions of the pairs of rows ``a, b`` that pass every test on their signatures."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for at in range(0, BANDS * ROWS, BATCH):
        batch = signatures[:, at:at + BATCH]
        matches += (batch[a[alive]] == batch[b[alive]]).sum(axis=1)
        keep = matches >= least_matches(at + BATCH, similarity / 100, miss)
        alive, matches = alive[keep], matches[keep]
    return alive


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)


def _plausible(pairs: DataFrame, signatures: DataFrame, similarity: int, miss: float) -> DataFrame:
    """The pairs ``a, b`` that pass every test on their signatures."""
    def test(batches):
        for batch in batches:
            both = np.concatenate([_signatures(batch.column("left")), _signatures(batch.column("right"))])
            left = np.arange(batch.num_rows)
            alive = pa.array(_alive(both, left, left + batch.num_rows, similarity, miss))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(alive) for c in "ab"], names=["a", "b"])

    with_both = (pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
                 .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b"))
    return with_both.select("a", "b", "left", "right").mapInArrow(test, pairs.select("a", "b").schema)


def _may_link(x: np.ndarray, y: np.ndarray, whole: bool, similarity: int, miss: float) -> bool:
    """Whether two sorted sets are similar enough; if they are not ``whole``
    but the smallest hashes, whether the full sets may be."""
    union = np.union1d(x, y)
    common = len(x) + len(y) - len(union)
    if whole:
        return 100 * common >= similarity * len(union)
    seen = union[:SKETCH]  # a uniform sample of the union
    common = np.isin(seen, x, assume_unique=True) & np.isin(seen, y, assume_unique=True)
    return common.sum() >= least_matches(len(seen), similarity / 100, miss)


def _across_components(members: DataFrame, similarity: int, miss: float) -> DataFrame:
    """Links ``a, b`` between components within each bucket.

    ``members`` holds ``band, slot, size`` (of the bucket), ``id, n,
    component, signature``, ``shingles`` (the smallest) and ``slots`` (a bit
    for each bucket of the node). A pair is compared in its first common
    bucket. Links that are ``sure`` join
    components not yet joined in the same task; the others need a
    comparison of the full sets.
    """
    def compare(table: pa.Table) -> pa.Table:
        signatures, n = _signatures(table["signature"]), table["n"].to_numpy()
        component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        part, low, high = (table[c].to_numpy() for c in ("part", "low", "high"))
        one, other = np.flatnonzero(part == low[0]), np.flatnonzero(part == high[0])
        a, b = np.repeat(one, len(other)), np.tile(other, len(one))
        keep = (component[a] != component[b]) & (100 * np.minimum(n[a], n[b]) >= similarity * np.maximum(n[a], n[b]))
        if low[0] == high[0]:
            keep &= a < b
        a, b = a[keep], b[keep]
        alive = _alive(signatures, a, b, similarity, miss)
        a, b = a[alive], b[alive]
        slot, slots = table["slot"][0].as_py(), table["slots"].to_numpy()
        seen = np.zeros(len(a), bool)
        for i in range(slot):
            values = signatures[:, i * ROWS:(i + 1) * ROWS]
            seen |= (slots[a] >> i & 1).astype(bool) & (values[a] == values[b]).all(axis=1)
        sets = table["shingles"].combine_chunks()
        bounds, hashes = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
        joined, links = component.copy(), []
        for x, y in zip(a[~seen], b[~seen]):
            if joined[x] == joined[y]:
                continue
            whole = max(n[x], n[y]) <= SKETCH
            if _may_link(hashes[bounds[x]:bounds[x + 1]], hashes[bounds[y]:bounds[y + 1]], whole, similarity, miss):
                links.append((x, y, whole))
                if whole:
                    joined[joined == joined[y]] = joined[x]
        x, y, sure = (pa.array([link[i] for link in links], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.bool_())))
        return pa.table({"a": table["id"].take(x), "b": table["id"].take(y), "sure": sure})

    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    id_type = members.schema["id"].dataType.simpleString()
    return (members.withColumn("part", F.pmod(F.xxhash64("id", F.lit(BLOCK)), parts).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
            .groupBy("band", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}, sure boolean"))


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    small = pairs.count() <= BROADCAST_ROWS

    def sets(column: str, wanted: DataFrame) -> DataFrame:
        wanted = F.broadcast(wanted) if small else wanted
        return _shingle_sets(documents.join(wanted, documents["id"] == wanted[column]).drop("id"), shingle)

    left = sets("a", pairs).withColumnRenamed("shingles", "of_a")
    right = sets("b", pairs.select("b").distinct()).withColumnRenamed("shingles", "of_b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return left.join(right, "b").where(
        100 * common >= similarity * (F.size("of_a") + F.size("of_b") - common)).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY,
                    miss: float = MISS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when the intersection of their sets of word
    shingles has at least ``similarity`` per cent of the union. ``component_id``
    is the smallest id reachable over links, and ``kept`` marks that document.
    Words are separated by white space; A-Z count as lower case. A text of
    fewer words than a shingle is one shingle; a null or blank text has none
    and is linked with nothing. Rows that share a ``doc_id`` share a component.
    A row without id has no component and is kept. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").alias("id"), "text")
    id_type = documents.schema["id"].dataType.simpleString()
    signed = settled(documents.mapInArrow(
        _sign(shingle), f"id {id_type}, n_shingles long, set_key binary, signature binary"))
    nodes = signed.where("signature is not null and id is not null")
    firsts = settled(nodes.groupBy("set_key").agg(F.min("id").alias("node")))
    # one row per set; of rows that share an id the versions stay apart until components are formed
    single = nodes.join(firsts, (nodes["set_key"] == firsts["set_key"]) & (F.col("id") == F.col("node"))) \
        .select("id", "n_shingles", "signature").dropDuplicates(["id"])
    texts = documents.join(F.broadcast(firsts.select("node")), F.col("id") == F.col("node"), "leftsemi") \
        if firsts.count() <= BROADCAST_ROWS else documents

    def bands(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(-1, BANDS, ROWS // 2)
            key = np.arange(BANDS, dtype=np.uint64)[None, :]
            for i in range(ROWS // 2):
                key = mix(key + values[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel().view(np.int64)), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(values))),
                 *(batch.column(c).take(pa.array(np.repeat(np.arange(len(values)), BANDS))) for c in ("id", "n_shingles"))],
                names=["band", "slot", "id", "n"])

    single = settled(single)
    banded = single.mapInArrow(bands, f"band long, slot int, id {id_type}, n long")
    # buckets of one node are done, and of buckets with the same nodes one is enough
    shared = settled(banded.groupBy("band").agg(
        F.count("*").alias("size"), *(F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"nodes{i}") for i in range(2)))
        .where("size > 1").groupBy("size", "nodes0", "nodes1").agg(F.min("band").alias("band")).select("band"))
    members = settled(banded.join(shared, "band"))

    def may_reach(n, m):  # the smaller set must be large enough to fill its share of the union
        return 100 * F.least(n, m) >= similarity * F.greatest(n, m)

    links, components, complete = None, None, False
    for turn in range(STAR_ROUNDS + 1):
        placed = members.withColumn("component", F.col("id")) if components is None else \
            members.join(components, "id", "left").select(
                "band", "slot", "id", "n", F.coalesce("component_id", "id").alias("component"))
        # another centre each round; a bucket within one component is done
        rank = F.xxhash64("id", F.lit(turn)) if turn else F.lit(0).cast("long")
        mixed = settled(placed.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
            F.min(F.struct(rank.alias("rank"), "id", "n", "component")).alias("centre"))
            .where("low < high").drop("low", "high"))
        held, sent = mixed.agg(F.sum("size"), F.sum(F.col("size") * F.ceil(F.col("size") / BLOCK))).first()
        if not held:
            break
        rest = placed.join(mixed, "band")
        complete = turn == STAR_ROUNDS or turn > 0 and sent <= STAR_GAIN * held
        if complete:
            rest = settled(rest.drop("centre"))
            wanted = settled(rest.groupBy("id").agg(F.expr("bit_or(shiftleft(1L, slot))").alias("slots")))
            sketches = _shingle_sets(texts.join(wanted, "id"), shingle, SKETCH)
            found = settled(_across_components(
                rest.join(single.select("id", "signature"), "id").join(sketches, "id"), similarity, miss))
            new, plausible = found.where("sure").select("a", "b"), found.where("not sure").select("a", "b").distinct()
            if not plausible.isEmpty():
                new = new.union(_confirmed(plausible, texts, shingle, similarity))
        else:
            pairs = rest.where((F.col("component") != F.col("centre.component"))
                               & may_reach(F.col("n"), F.col("centre.n"))) \
                .select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct()
            new = _confirmed(settled(_plausible(pairs, single, similarity, miss)), texts, shingle, similarity)
        new = settled(new)
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            components = settled(connected_components(links))
        if complete:
            break

    out = signed.join(firsts, "set_key", "left").select("id", "n_shingles", F.coalesce("node", "id").alias("node"))
    if components is not None:
        out = out.join(components.withColumnRenamed("id", "node"), "node", "left") \
            .withColumn("node", F.coalesce("component_id", "node"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.col("node").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("node"), F.lit(True)).alias("kept"))


def document_classes(spark: SparkSession, folder: str, shingle: int = 4) -> DataFrame:
    """The near-duplicate class of every document, on shingles of four words."""
    return near_duplicates(read_corpus(spark, folder), shingle)
