"""Language of each word by a linear-chain conditional random field.

A word's features are itself (lexicon), its first and last bytes (affixes) and
its byte trigrams, hashed into one weight table. Transition weights say how
likely the language changes between words. Forward-backward gives each word's
probabilities, and their mean over all words gives the language of a document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus
from storelens.llm.textarrays import BYTE_VALUES, LOWER, SpanHash, TextBlock, blocks, byte_class

UNDETERMINED = "und"
CHAIN = 64               # words per chain; a longer text is read as consecutive chains
SAMPLE_DOCUMENTS = 400   # training documents per language, chosen by a hash of their ids
SAMPLE_CHARS = 1_500     # characters taken from each, at a place that the hash chooses
EPOCHS = 40
WORDS_AT_ONCE = 512 << 10  # bytes of text labelled together

_BITS = 18
_WORD_BYTES = byte_class((0x61, 0x7A), (0x80, 0xFF))


def _lower(data: np.ndarray) -> np.ndarray:
    """A-Z and the accented capitals of Latin-1 in lower case."""
    data = LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    data[capital] += 0x20
    return data


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all features, and the word of each."""
    spans, word = SpanHash(BYTE_VALUES[data]), np.arange(len(start))
    pieces = [(start, end)]
    pieces += [(start, np.minimum(start + k, end)) for k in (1, 2, 3)]
    pieces += [(np.maximum(end - k, start), end) for k in (1, 2, 3)]
    rows = [spans(a, b) * np.uint64(2 * i + 1) for i, (a, b) in enumerate(pieces)]
    count = np.maximum(end - start - 2, 0)
    inner = np.repeat(word, count)
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    rows.append(spans(at, at + 3) * np.uint64(99))
    return (np.concatenate(rows) >> np.uint64(64 - _BITS)).astype(np.int64), np.concatenate([*[word] * len(pieces), inner])


def _emissions(weights: np.ndarray, rows: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(word, weights[rows, k], n) for k in range(weights.shape[1])], axis=1)


def _posteriors(emission: np.ndarray, transition: np.ndarray, length: np.ndarray,
                learning: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of each label at each place of each chain, and, for
    ``learning``, the expected number of each transition. ``emission`` is
    chains x places x labels."""
    chains, places, labels = emission.shape
    inside = np.arange(places)[None, :] < length[:, None]
    local = np.exp(emission - emission.max(axis=2, keepdims=True))
    local[~inside] = 1
    move = np.exp(transition)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        x = ahead[:, t - 1] @ move * local[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        x = (behind[:, t + 1] * local[:, t + 1]) @ move.T
        behind[:, t] = np.where(inside[:, t + 1, None], x / x.sum(axis=1, keepdims=True), 1)
    each = ahead * behind
    each /= each.sum(axis=2, keepdims=True)
    if not learning:
        return each, None
    both = ahead[:, :-1, :, None] * move * (local * behind)[:, 1:, None, :]
    both /= both.sum(axis=(2, 3), keepdims=True)
    return each, both[inside[:, 1:]].sum(axis=0)


def fit(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 0) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, feature weights and transition weights.

    The texts have one known language each. Spliced stretches of different
    languages make the code-switched chains that transitions are learned from.
    """
    names = sorted(set(labels))
    block, rng = TextBlock(pa.array(texts, pa.string())), np.random.default_rng(seed)
    data = _lower(block.bytes)
    words = block.words(_WORD_BYTES, data)
    label = np.array([names.index(x) for x in labels])[words.document()]
    edges, at = [], 0
    while at < len(label):  # stretches of 8 to 63 words, dealt out in random order
        edges.append(at)
        at += int(rng.integers(8, CHAIN))
    stretches = np.split(np.arange(len(label)), edges[1:])
    order = np.concatenate([stretches[i] for i in rng.permutation(len(stretches))]) if len(label) else np.zeros(0, int)
    order = order[:len(order) // CHAIN * CHAIN or len(order)]
    size = min(CHAIN, max(1, len(order)))
    gold = label[order].reshape(-1, size)
    rows, word = _features(data, words.start[order], words.end[order])
    weights, transition = np.zeros((1 << _BITS, len(names))), np.zeros((len(names),) * 2)
    if len(names) < 2 or not len(order):
        return names, weights.astype(np.float32), transition
    seen = np.zeros_like(transition)
    np.add.at(seen, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
    squares, moved = np.full_like(weights, 1e-6), np.full_like(transition, 1e-6)
    for _ in range(epochs):  # AdaGrad on the likelihood of the chains
        chance, moves = _posteriors(_emissions(weights, rows, word, len(order)).reshape(*gold.shape, -1),
                                    transition, np.full(len(gold), size), True)
        error = np.eye(len(names))[gold] - chance
        flat = error.reshape(-1, len(names))
        slope = np.stack([np.bincount(rows, flat[word, k], 1 << _BITS) for k in range(len(names))], axis=1) / len(order)
        squares += slope ** 2
        weights += 0.2 * slope / np.sqrt(squares)
        slope = (seen - moves) / len(order)
        moved += slope ** 2
        transition += 0.2 * slope / np.sqrt(moved)
    return names, weights.astype(np.float32), transition


def word_probabilities(model, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and the words' documents."""
    names, weights, transition = model
    data = _lower(block.bytes)
    words = block.words(_WORD_BYTES, data)
    document = words.document()
    if not len(document):
        return np.zeros((0, len(names))), document
    code, distinct = pd.factorize(words.hashes())  # a repeated word is scored once
    example = np.empty(len(distinct), np.int64)
    example[code] = np.arange(len(code))
    score = _emissions(weights, *_features(data, words.start[example], words.end[example]), len(example))
    place = np.arange(len(document)) - words.first[document]
    chain = np.cumsum((place % CHAIN) == 0) - 1
    emission = np.zeros((chain[-1] + 1, CHAIN, len(names)))
    emission[chain, place % CHAIN] = score[code]
    each, _ = _posteriors(emission, transition, np.bincount(chain))
    return each[chain, place % CHAIN], document


def predict(documents: DataFrame, model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: the mean probability of that
    language over all words). Null texts and texts without any letter are
    ``und`` with score 0. Existing columns of those names are replaced."""
    documents = documents.drop("lang_pred", "score")
    if not model[0]:  # nothing was learned
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    sent = documents.sparkSession.sparkContext.broadcast(model)  # 4 MB for four languages

    def label(batches):
        names = np.array([*sent.value[0], UNDETERMINED], object)
        for batch, block in blocks(batches, limit=WORDS_AT_ONCE):
            chance, document = word_probabilities(sent.value, block)
            count = np.maximum(np.bincount(document, minlength=len(block)), 1)
            mean = np.stack([np.bincount(document, chance[:, k], len(block)) for k in range(chance.shape[1])], axis=1) / count[:, None]
            best, top = mean.argmax(axis=1), mean.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[np.where(top > 0, best, -1)], pa.string()), pa.array(np.minimum(top, 1.0))],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    out = documents.mapInArrow(label, schema)
    return out.withColumn("lang_pred", F.when(letter, F.col("lang_pred")).otherwise(UNDETERMINED)) \
        .withColumn("score", F.when(letter, F.col("score")).otherwise(0.0))


def learn(documents: DataFrame):
    """A model from at most ``SAMPLE_DOCUMENTS`` documents per value of ``lang``.

    Without any document that has both a language and a text, the model knows
    no language, and every text is ``und``.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    start = F.pmod("hash", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = (documents.where("lang is not null and text is not null")
              .select("lang", "text", F.xxhash64("doc_id").alias("hash"))
              .withColumn("text", F.substring("text", start, F.lit(SAMPLE_CHARS)))
              .withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS)
              .select("lang", "text", "hash").collect())
    sample.sort(key=lambda r: (r.hash, r.text))
    return fit([r.text for r in sample], [r.lang for r in sample])


def held_out(key: Column, parts: int, part: int) -> Column:
    """True for the rows kept out of learning, by the checksum of their id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is never learned from."""
    documents = read_corpus(spark, folder)
    test = held_out(F.col("doc_id"), 5, 0)
    return predict(documents.select("doc_id", "text"), learn(documents.where(~test))) \
        .select("doc_id", test.alias("held_out"), "lang_pred", "score")
