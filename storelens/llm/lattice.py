"""Probability of texts under a lattice of subword pieces.

The pieces of an existing tokenizer vocabulary spell every word in many ways.
The probability of a word is the sum over all of them, found by one forward
pass in log space. The weights start from the scores stored with the
vocabulary and are fitted to the distinct training words.

A word seen in training has an edge of its own over the whole word, weighted by
its count less a discount; the discounts pay for the spellings. A document
draws its tokens from these probabilities and, the longer it gets, from the
tokens it already holds, because texts repeat their words. How strongly is
measured on the training documents, each scored without its own counts.
"""

from __future__ import annotations

import os
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus, settled
from storelens.llm.language import held_out
from storelens.llm.textarrays import BYTE_VALUES, LOWER, SpanHash, TextBlock

END = " "                # the token after each document; no word holds a blank
BLOCK_BYTES = 16 << 20   # text whose words are looked up together; a longer document is a block of its own
FITTING_ROUNDS = 3
LONGEST_PIECE = 24       # bytes; longer pieces of a vocabulary are rulers and white space
#: tokens that the corpus is worth against those the document holds already
CORPUS_WEIGHTS = (100.0, 300.0, 1_000.0, 3_000.0, 10_000.0, 1e8)

_LN10 = np.log(10)


class Pieces:
    """Byte strings with weights. The first piece of a word begins with a
    blank; the pieces after it and the stop have a distribution of their own."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray, stop: float = 0.2):
        self.pieces, self.weights, self.stop = pieces, weights, stop

    @classmethod
    def from_vocabulary(cls, path: str) -> Pieces:
        """The pieces of a sentencepiece file, heavier the better their score
        ranks, and every single byte."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        best: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            usable = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
            if usable and len(piece) <= LONGEST_PIECE and b" " not in piece[1:] and piece.lower() == piece:
                best[piece] = max(model.get_score(i), best.get(piece, -np.inf))
        least = min(best.values(), default=0.0)
        for value in range(256):
            best.setdefault(bytes([value]), least)
        pieces = sorted(best, key=lambda p: (-best[p], p))
        return cls(pieces, 1.0 / np.arange(10, 10 + len(pieces)))

    @cached_property
    def _tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, the sorted hashes of its pieces and their numbers."""
        tables = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        size = np.array([len(p) for p in self.pieces])
        for length in range(1, size.max() + 1):
            own = np.flatnonzero(size == length)
            data = np.frombuffer(b"".join(self.pieces[i] for i in own), np.uint8)
            start = np.arange(len(own)) * length
            hashes = SpanHash(BYTE_VALUES[data])(start, start + length)
            order = np.argsort(hashes)
            tables.append((hashes[order], own[order]))
        return tables

    @cached_property
    def _logs(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Log probability of each piece as the first and as a later one, and of the stop."""
        first = np.array([p[:1] == b" " for p in self.pieces])
        later = self.weights[~first].sum()
        stop = self.stop * later / (1 - self.stop)
        with np.errstate(divide="ignore"):
            return (np.log(np.where(first, self.weights, 0) / self.weights[first].sum()),
                    np.log(np.where(first, 0, self.weights) / (later + stop)), float(np.log(self.stop)))

    def _spread(self, words: pa.Array):
        """The words' bytes with a blank before each, longest first."""
        size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(-size, kind="stable")
        data = b"".join(b" " + w for w in words.cast(pa.binary()).take(pa.array(order)).to_pylist())
        size = size[order] + 1
        return order, size, np.cumsum(size) - size, SpanHash(BYTE_VALUES[np.frombuffer(data, np.uint8)])

    def _edges(self, spans: SpanHash, start: np.ndarray, at: int) -> np.ndarray:
        """Number of the piece of each length that ends at byte ``at`` of each word, or -1."""
        longest = min(at, len(self._tables) - 1)
        out = np.full((longest, len(start)), -1)
        for length in range(1, longest + 1):
            known, number = self._tables[length]
            if len(known):
                hashes = spans(start + at - length, start + at)
                slot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                out[length - 1] = np.where(known[slot] == hashes, number[slot], -1)
        return out

    def _forward(self, size: np.ndarray, start: np.ndarray, spans: SpanHash, keep: bool = False):
        """Log probability of each prefix; with ``keep`` also all edges."""
        first, later, _ = self._logs
        first, later = np.append(first, -np.inf), np.append(later, -np.inf)
        ahead, edges = [np.zeros(len(size))], []
        for at in range(1, int(size.max(initial=0)) + 1):
            active = int(np.searchsorted(-size, -at, "right"))
            piece = self._edges(spans, start[:active], at)
            ways = np.stack([ahead[at - 1 - i][:active] + (first if at - 1 == i else later)[piece[i]]
                             for i in range(len(piece))])
            top = ways.max(axis=0)
            safe = np.where(np.isfinite(top), top, 0)
            with np.errstate(divide="ignore"):
                ahead.append(safe + np.log(np.exp(ways - safe).sum(axis=0)))
            if keep:
                edges.append((piece, ways))
        return ahead, edges

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural logarithm of each word's probability, over all its spellings."""
        order, size, start, spans = self._spread(words)
        ahead, _ = self._forward(size, start, spans)
        out = np.zeros(len(words))
        for at in range(1, len(ahead)):
            done = slice(np.searchsorted(-size, -at, "left"), np.searchsorted(-size, -at, "right"))
            out[order[done]] = ahead[at][done] + self._logs[2]
        return out

    def expected_uses(self, words: pa.Array) -> np.ndarray:
        """How often each piece spells the words, weighting every spelling by
        its probability; the last value counts the words."""
        _, size, start, spans = self._spread(words)
        ahead, edges = self._forward(size, start, spans, keep=True)
        uses = np.zeros(len(self.pieces) + 1)
        share = [np.zeros(len(a)) for a in ahead]  # chance that a spelling has a border there
        for at in range(len(ahead) - 1, 0, -1):
            piece, ways = edges[at - 1]
            share[at][np.searchsorted(-size, -at, "left"):] = 1
            chance = np.exp(ways - ahead[at]) * share[at]
            for i in range(len(piece)):
                share[at - 1 - i][:len(chance[i])] += chance[i]
            uses += np.bincount(np.where(piece < 0, 0, piece).ravel(), np.where(piece < 0, 0, chance).ravel(), len(uses))
        uses[-1] = len(size)
        return uses

    def reweighted(self, uses: np.ndarray) -> Pieces:
        later = sum(n for n, p in zip(uses, self.pieces) if p[:1] != b" ")
        return Pieces(self.pieces, uses[:-1] + 0.01, (uses[-1] + 1) / (uses[-1] + later + 2))


def _index(documents: DataFrame) -> DataFrame:
    """Two kinds of rows per block of documents: one per distinct token with
    ``code, word, n`` (its count in training documents), and one per document
    with the codes and counts of its tokens. ``document`` holds its columns."""
    def index(batches):
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(size.astype(np.int64)) // BLOCK_BYTES
            for at in np.split(np.arange(len(size)), np.flatnonzero(np.diff(block)) + 1):
                if len(at):
                    yield from rows(batch.slice(at[0], len(at)))

    def rows(batch):
        text = TextBlock(batch.column("text"))
        lists = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(
            len(text), pa.py_buffer(text.offsets), pa.py_buffer(LOWER[text.bytes])))
        words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        solid = pc.greater(pc.binary_length(words), 0)
        owner = owner[solid.to_numpy(zero_copy_only=False)]
        coded = words.filter(solid).dictionary_encode()
        distinct = pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_string())]).cast(pa.string())
        n, end = len(batch), len(distinct) - 1
        pair = np.concatenate([owner, np.arange(n)]) * (end + 1) + np.append(coded.indices.to_numpy(), np.full(n, end))
        pair, count = np.unique(pair, return_counts=True)
        owner, code = pair // (end + 1), (pair % (end + 1)).astype(np.int32)
        learned = batch.column("learned").to_numpy(zero_copy_only=False)
        total = np.bincount(code, count * learned[owner], end + 1).astype(np.int64)
        bounds = np.searchsorted(owner, np.arange(n + 1))
        cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        block = uuid4().int >> 65
        for number, fields in ((len(distinct), {"code": pa.array(np.arange(end + 1, dtype=np.int32)), "word": distinct, "n": pa.array(total)}),
                               (n, {"document": batch.column("document"), "learned": batch.column("learned"),
                                    "codes": cut(code), "counts": cut(count.astype(np.int32))})):
            kinds = {"code": pa.int32(), "word": pa.string(), "n": pa.int64(), "document": batch.column("document").type,
                     "learned": pa.bool_(), "codes": pa.binary(), "counts": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(np.full(number, block)), *(
                fields[c] if c in fields else pa.nulls(number, kind) for c, kind in kinds.items())], names=["block", *kinds])

    kind = documents.schema["document"].dataType.simpleString()
    schema = f"block long, code int, word string, n long, document {kind}, learned boolean, codes binary, counts binary"
    return documents.mapInArrow(index, schema)


def fit(words: DataFrame, pieces: Pieces, rounds: int = FITTING_ROUNDS) -> Pieces:
    """Weights fitted to the rows of ``word``; each distinct word should come
    once, as a new word is likelier to look like a rare one than a common one."""
    for _ in range(rounds):
        sent = words.sparkSession.sparkContext.broadcast(pieces)  # bounded by the vocabulary

        def uses(batches):
            total = sum(sent.value.expected_uses(b.column("word")) for b in batches if len(b))
            if np.ndim(total):
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "uses"])

        found = words.select("word").mapInArrow(uses, "piece long, uses double").groupBy("piece").sum("uses").collect()
        total = np.zeros(len(pieces.pieces) + 1)
        for piece, n in found:  # one row per piece at most
            total[piece] = n
        pieces = pieces.reweighted(total)
    return pieces


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, carried back to x (for x > 0)."""
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) \
        + 1 / (1260 * y ** 5) - np.log(np.prod([x + i for i in range(8)], axis=0))


def _drawn(log_p: np.ndarray, count: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each corpus weight, the log probability of each document that draws
    its tokens from the corpus and from itself."""
    many = np.flatnonzero(count > 1)
    out = []
    for weight in CORPUS_WEIGHTS:
        each = log_p + np.log(weight)
        p = weight * np.exp(log_p[many])
        each[many] += _log_gamma(p + count[many]) - _log_gamma(p + 1)
        out.append(np.add.reduceat(each, first) - (_log_gamma(weight + length) - _log_gamma(np.full(1, weight))))
    return np.stack(out, axis=1)


def text_likelihood(documents: DataFrame, learned: Column, vocabulary: str) -> DataFrame:
    """Add ``n_tokens, n_known, train_tokens, base_score, score`` to the documents.

    Tokens are the words between white space, A-Z in lower case, and an end.
    ``learned`` marks the rows to learn from. ``score`` is the log10 probability
    of all tokens; ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) with
    the token's count, all tokens and distinct tokens of the learned rows.
    A null or empty text is one end. If nothing is learned from, every token is
    unknown and words are weighted by the vocabulary's own scores. Repeated
    rows are scored and learned from each time. ``text`` and columns of the
    new names are not returned.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rest = [c for c in documents.columns if c != "text" and c not in added]
    index = settled(_index(documents.select(
        "text", F.struct(*rest, F.lit(0).alias(f"_{len(rest)}")).alias("document"), F.coalesce(learned, F.lit(False)).alias("learned"))))
    words = settled(index.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct, once, twice = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    pieces = fit(words.where((F.col("n") > 0) & (F.col("word") != END)), Pieces.from_vocabulary(vocabulary))
    sent = documents.sparkSession.sparkContext.broadcast(pieces)

    def spell(batches):
        for batch in batches:
            word = batch.column("word")
            chance = np.where(pc.equal(word, END).to_numpy(zero_copy_only=False), -np.inf, sent.value.log_probability(word))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], names=["word", "n", "spelled"])

    def log_p(count, spelled):
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(np.maximum(count - discount, 0)), np.where(
                np.isinf(spelled), np.log(0.5), spelled + np.log(discount * distinct + 0.5))) - np.log(total + 1)

    def score(table: pa.Table) -> pa.Table:
        of_word = pc.is_valid(table["code"])
        values, rows = table.filter(of_word), table.filter(pc.invert(of_word))
        n, spelled = np.zeros(len(values), np.int64), np.zeros(len(values))
        n[values["code"].to_numpy()], spelled[values["code"].to_numpy()] = values["n"].to_numpy(), values["spelled"].to_numpy()
        code, count = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int32).astype(np.int64) for c in ("codes", "counts"))
        size = pc.binary_length(rows["codes"]).to_numpy() // 4
        first = np.cumsum(size) - size
        length = np.add.reduceat(count, first)
        own = count * np.repeat(rows["learned"].to_numpy(), size)
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        scores = _drawn(log_p(n, spelled)[code], count, first, length)
        unseen = _drawn(log_p(n[code] - own, spelled[code]), count, first, length) * (own[first] > 0)[:, None]
        lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
        return pa.table({"document": rows["document"], "n_tokens": length, "n_known": np.add.reduceat(count * (n[code] > 0), first),
                         "base_score": np.add.reduceat(count * base[code], first), "scores": lists(scores / _LN10), "unseen": lists(unseen)})

    spelled = words.mapInArrow(spell, "word string, n long, spelled double")
    values = index.where("word is not null").select("word", "block", "code").join(spelled, "word").drop("word")
    both = index.where("word is null").select("block", "document", "learned", "codes", "counts").unionByName(values, allowMissingColumns=True)
    kind = both.schema["document"].dataType.simpleString()
    scored = settled(both.groupBy("block").applyInArrow(
        score, f"document {kind}, n_tokens long, n_known long, base_score double, scores array<double>, unseen array<double>"))
    fits = scored.agg(*(F.sum(F.col("unseen")[i]) for i in range(len(CORPUS_WEIGHTS)))).first()
    best = int(np.argmax([x or 0.0 for x in fits]))
    return scored.select(*(F.col("document")[c].alias(c) for c in rest), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", F.col("scores")[best].alias("score"))


def document_likelihood(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The probability of every document; a fifth of them is never learned from.

    ``vocabulary`` is the path of a sentencepiece file; the default is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    test = held_out(F.col("doc_id"), 5, 1)
    documents = read_corpus(spark, folder).select("doc_id", "text", test.alias("held_out"))
    return text_likelihood(documents, ~F.col("held_out"), vocabulary)
