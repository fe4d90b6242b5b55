"""Text quality learned from trusted positives and unlabelled text.

Few texts are known to be good and most are unlabelled. The classifier
minimises the non-negative unbiased risk: unlabelled texts count as negative,
less the share of that risk which the positives among them explain. That
difference is never let below zero, which would reward overfitting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus
from storelens.llm.language import held_out
from storelens.llm.textarrays import TextBlock, blocks, byte_class

SAMPLE_ROWS = 20_000   # at most about so many positives, and twice as many unlabelled texts
HIDDEN = 24
STEPS = 1_500
GOOD = 0.7             # score from which a text counts as good

_SOLID = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Byte groups: lower case, upper case, digits, blanks, line ends, non-ASCII, each ASCII sign, controls
_GROUP = np.full(256, 38)
_GROUP[97:123], _GROUP[65:91], _GROUP[48:58], _GROUP[[9, 32]], _GROUP[10], _GROUP[128:] = 0, 1, 2, 3, 4, 5
_signs = [i for i in range(33, 127) if not chr(i).isalnum()]
_GROUP[_signs] = 6 + np.arange(len(_signs))
FEATURES = 39 + 6


def features(block: TextBlock) -> np.ndarray:
    """Shares of byte groups, and measures of length and repetition, per document."""
    n, size = len(block), np.diff(block.offsets)
    document = np.repeat(np.arange(n), size)
    groups = np.bincount(document * 39 + _GROUP[block.bytes], minlength=n * 39).reshape(n, 39)
    words = block.words(_SOLID)
    of, count, hashes = words.document(), np.maximum(words.counts(), 1), words.hashes()
    order = np.lexsort((hashes, of))
    again = np.zeros(len(of), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (of[1:] == of[:-1])
    stutter = np.zeros(len(of), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    length = words.end - words.start
    per = lambda x: np.bincount(of, x, n) / count
    more = [np.log1p(words.counts()) / 8, per(again), per(stutter), per(length) / 10, per(length == 1), per(length > 12)]
    return np.hstack([np.sqrt(groups / np.maximum(size, 1)[:, None]), np.stack(more, axis=1)]).astype(np.float32)


class Model:
    """One hidden layer on scaled features."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = sample.mean(axis=0), sample.std(axis=0) + 0.02
        self.weights = [rng.normal(0, 0.2, (FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[0] + self.weights[1])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.weights[2] + self.weights[3][0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -40, 40)))

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """For the loss whose derivative by each row's margin is ``slope``."""
        h = self.hidden(x)
        back = slope[:, None] * self.weights[2] * (1 - h * h)
        scaled = np.clip((x - self.mean) / self.scale, -8, 8)
        return [scaled.T @ back, back.sum(axis=0), h.T @ slope, np.array([slope.sum()])]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, seed: int = 0) -> Model:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))
    with the logistic loss, on random batches with Adam."""
    model, rng = Model(unlabelled, seed), np.random.default_rng(seed)
    first, second = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 512)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1024)]
        at_p, at_u = model.score(p), model.score(u)
        excess = np.mean(-np.log(1 - at_u + 1e-9)) - prior * np.mean(-np.log(1 - at_p + 1e-9))
        negative = [a - b for a, b in zip(model.gradient(u, at_u / len(u)), model.gradient(p, prior * at_p / len(p)))]
        if excess >= 0:
            slope = [a + b for a, b in zip(negative, model.gradient(p, prior * (at_p - 1) / len(p)))]
        else:  # step back from where the risk of negatives fell below zero
            slope = [-a for a in negative]
        for i, g in enumerate(slope):
            g = g + 1e-4 * model.weights[i]
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
            model.weights[i] = model.weights[i] - 0.005 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return model


def _sampled(df: DataFrame, rows: int) -> np.ndarray:
    """Features of about ``rows`` rows, chosen by a hash of the id."""
    share = min(1.0, rows / max(1, df.count()))

    def measure(batches):
        for batch, block in blocks(batches):
            x = features(block)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(np.arange(0, x.size + 1, FEATURES, dtype=np.int32)), pa.array(x.ravel()))], names=["doc_id", "x"])

    chosen = df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    kind = df.schema["doc_id"].dataType.simpleString()
    table = chosen.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, x array<float>").orderBy("doc_id").toArrow()
    return table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from ``labels`` (``doc_id, quality``) and the documents' texts.

    The class prior is the share of good texts among all labelled ones. Only
    positives are used as labelled examples.
    """
    prior = labels.agg(F.avg("quality")).first()[0]
    if prior is None:
        raise ValueError("there are no labels to learn from")
    good = labels.where("quality = 1").select("doc_id").distinct()
    positive = _sampled(documents.join(good, "doc_id", "leftsemi"), SAMPLE_ROWS)
    return fit(positive, _sampled(documents, 2 * SAMPLE_ROWS), min(prior, 0.99))


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts), replacing any column of
    that name. Null and empty texts are scored like any other."""
    documents = documents.drop("score")
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches):
        for batch, block in blocks(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.score(features(block)))],
                                             names=[*batch.schema.names, "score"])

    return documents.mapInArrow(rate, documents.select("*", F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a quarter is never learned from."""
    documents = read_corpus(spark, folder).select("doc_id", "text")
    test = held_out(F.col("doc_id"), 4, 2)
    model = learn(documents.where(~test), read_corpus(spark, folder, "labels").where(~test))
    return predict(documents, model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
