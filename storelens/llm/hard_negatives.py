"""Hard negatives of anchor vectors, found with bounds along spanning trees.

All rows are scored where they lie, against groups of anchors that are sent to
every task. Similar anchors form a spanning tree of short edges. The score of a
row at a child anchor differs from that at the parent by at most the edge's
length times the row's norm, so only rows whose bounds overlap the child's
window are scored again. Scores are inner products of whole numbers and exact.

The anchors themselves, a sample of the rows, give each window its first lower
limit. That limit keeps the number of rows returned per anchor small, however
many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus, settled
from storelens.llm.vectors import finite, list_matrix
from storelens.session import checkpoint_root

POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95       # a negative's score in per cent of the positive's
GROUP = 16_384           # anchors sent to the tasks at once
TREE = 512               # anchors per tree
ROWS = 2_048             # rows scored at once

_ALL = np.iinfo(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T``; fast while every sum fits the 53 bits of a double."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def spanning_trees(vectors: np.ndarray, limit: int = TREE) -> list[list[tuple[int, int, float]]]:
    """Trees of ``(row, parent, distance)``, parents first; a root's parent is -1.

    Rows are halved along their widest dimension until a part has at most
    ``limit``; each part gets its shortest spanning tree.
    """
    parts, trees = [np.arange(len(vectors))] if len(vectors) else [], []
    while parts:
        part = parts.pop()
        own = vectors[part].astype(np.float64)
        if len(part) > limit:
            order = np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")
            parts += [part[order[:len(order) // 2]], part[order[len(order) // 2:]]]
            continue
        near, parent, open_ = np.full(len(part), np.inf), np.full(len(part), -1), np.ones(len(part), bool)
        near[0], tree = 0, []
        for _ in range(len(part)):
            at = int(np.where(open_, near, np.inf).argmin())
            tree.append((int(part[at]), int(part[parent[at]]) if parent[at] >= 0 else -1, float(near[at])))
            open_[at] = False
            distance = np.sqrt(((own - own[at]) ** 2).sum(axis=1))
            closer = open_ & (distance < near)
            near[closer], parent[closer] = distance[closer], at
        trees.append(tree)
    return trees


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores; ties go to the smaller id."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))[:count]


class Slots:
    """Windows of scores, several per anchor, and the best rows found in each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.low, self.high, self.count, self.same_label = low.copy(), high, count, same_label
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for slot in np.flatnonzero(self.low[anchor] <= self.high[anchor]):
            inside = (scores >= self.low[anchor, slot]) & (scores <= self.high[anchor, slot])
            if inside.any():
                s, i = scores[inside], ids[inside]
                if (anchor, slot) in self.found:
                    s, i = (np.concatenate(x) for x in zip(self.found[anchor, slot], (s, i)))
                top = best(s, i, self.count)
                self.found[anchor, slot] = s[top], i[top]
                if len(top) == self.count:  # what scores less can't be among the best
                    self.low[anchor, slot] = max(self.low[anchor, slot], s[top[-1]])


def scan(anchors: dict[str, np.ndarray], trees: list, slots: Slots, ids: np.ndarray, labels: np.ndarray,
         vectors: np.ndarray) -> int:
    """Add the rows to the slots of all anchors; returns how many scores were computed."""
    norm, computed = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)), 0
    for tree in trees:
        least, most = {}, {}
        for anchor, parent, distance in tree:
            own = anchors["vector"][anchor][None]
            if parent < 0:
                scores = _products(vectors, own)[:, 0]
                least[anchor] = most[anchor] = scores.astype(np.float64)
                wanted = np.arange(len(ids))
            else:
                reach = distance * norm * (1 + 1e-12) + 1e-6  # rounding must not hide a row
                low, high = least[parent] - reach, most[parent] + reach
                live = slots.low[anchor] <= slots.high[anchor]
                wanted = np.flatnonzero((high >= slots.low[anchor][live].min()) & (low <= slots.high[anchor][live].max())) \
                    if live.any() else np.zeros(0, np.int64)
                scores = _products(vectors if len(wanted) == len(ids) else vectors[wanted], own)[:, 0]
                low[wanted] = high[wanted] = scores
                least[anchor], most[anchor] = low, high
            computed += len(wanted)
            fits = (labels[wanted] == anchors["label"][anchor]) == slots.same_label
            fits &= ids[wanted] != anchors["id"][anchor]
            slots.add(anchor, scores[fits], ids[wanted[fits]])
    return computed


def _search(items: DataFrame, anchors: dict[str, np.ndarray], trees: list, low: np.ndarray, high: np.ndarray,
            count: int, same_label: bool) -> DataFrame:
    """``anchor, slot, rank, id, score``: the best rows in each window of each anchor."""
    sample = Slots(low, high, count, same_label)
    for at in range(0, len(anchors["id"]), ROWS):
        part = slice(at, at + ROWS)
        scan(anchors, trees, sample, anchors["id"][part], anchors["label"][part], anchors["vector"][part])
    sent = items.sparkSession.sparkContext.broadcast((anchors, trees, sample.low, high))  # at most GROUP anchors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, trees, low, high = sent.value
        slots = Slots(low, high, count, same_label)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                scan(anchors, trees, slots, part.column("id").to_numpy(), part.column("label").to_numpy(),
                     list_matrix(part.column("vector"), anchors["vector"].shape[1]))
        rows = [(a, s, i, x) for (a, s), (scores, ids) in slots.found.items() for x, i in zip(scores, ids)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(rows, np.int64).T], names=["anchor", "slot", "id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return items.mapInArrow(search, "anchor long, slot long, id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(items: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``items`` holds ``id`` and ``label`` (whole numbers) and ``vector`` (array of
    whole numbers); rows with a null in any of them take no part. ``anchor``
    marks the anchors among them. The positives of an anchor are its best other
    rows of the same label, its negatives for each positive the best rows of
    other labels with ``low`` to ``high`` per cent of the positive's score. Ties
    go to the smaller id. Rows that share an id count once, with the smallest
    label and vector. Shorter vectors count as if they ended in zeros. An anchor
    without positives, or without rows in the window, has no row.
    """
    spark = items.sparkSession
    items = items.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    items = settled(items.withColumn("anchor", F.coalesce(anchor, F.lit(False))).groupBy(F.col("id").cast("long"))
                    .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), "anchor")).alias("row"))
                    .select("id", "row.*"))
    path = f"{checkpoint_root(spark)}/storelens-{uuid4().hex}"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    marked, rows = items.where("anchor"), items.drop("anchor")
    groups = -(-marked.count() // GROUP)
    width = items.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    for group in range(groups):
        table = marked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).orderBy("id").toArrow()
        anchors = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": list_matrix(table["vector"], width)}
        trees, n = spanning_trees(anchors["vector"]), len(anchors["id"])
        found = _search(rows, anchors, trees, np.full((n, 1), _ALL.min), np.full((n, 1), _ALL.max), positives, True).toArrow()
        place = found["anchor"].to_numpy(), found["rank"].to_numpy().astype(np.int64) - 1
        score, partner = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
        score[place], partner[place] = found["score"].to_numpy(), found["id"].to_numpy()
        least, most = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)  # empty windows
        hundreds, rest = np.divmod(score[place], 100)  # per cent of a score without leaving 64 bits
        least[place], most[place] = low * hundreds - (-low * rest // 100), high * hundreds + high * rest // 100
        held = spark.createDataFrame(pa.table({
            "anchor": place[0], "slot": place[1], "anchor_id": anchors["id"][place[0]],
            "positive_id": partner[place], "positive_score": score[place]}))
        _search(rows, anchors, trees, least, most, negatives, False).join(F.broadcast(held), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding of the folder, against all.

    Components are scaled by 256 to whole numbers. The labels of every seventh
    row move on by one, as a share of wrong labels that mining must live with.
    """
    rows = read_corpus(spark, folder, "embeddings").where(finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select(
        F.col("vec_id").alias("id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")), F.col("id") % 50 == 0)
