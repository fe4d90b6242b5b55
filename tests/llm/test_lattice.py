"""Text likelihood: all spellings of a word, and whole texts, worked out plainly."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import lattice


@pytest.fixture(scope="module")
def pieces():
    return lattice.Pieces([b" ", b" a", b" ab", b"a", b"b", b"ab", b"c", b"bc"], np.array([4.0, 3, 2, 1, 2, 3, 4, 5]), 0.3)


def spellings(pieces, word):
    """Probability and pieces of every way to spell the word."""
    weight = dict(zip(pieces.pieces, pieces.weights))
    first = sum(w for p, w in weight.items() if p[:1] == b" ")
    later = sum(w for p, w in weight.items() if p[:1] != b" ")

    def rest(text, used, chance):
        if not text:
            yield chance * pieces.stop, used
        for p, w in weight.items():
            if text.startswith(p) and bool(used) != (p[:1] == b" "):
                yield from rest(text[len(p):], [*used, p], chance * (w / later * (1 - pieces.stop) if used else w / first))
    return list(rest(b" " + word.encode(), [], 1.0))


def test_all_spellings_count(pieces):
    words = ["ab", "abc", "c", "abab", "bcbcab", "x"]
    got = pieces.log_probability(pa.array(words))
    for word, p in zip(words[:-1], got):
        assert math.isclose(math.exp(p), sum(c for c, _ in spellings(pieces, word)), rel_tol=1e-9)
    assert got[-1] == -np.inf
    want = Counter()
    for word in words[:-1]:
        ways = spellings(pieces, word)
        for chance, used in ways:
            for p in used:
                want[p] += chance / sum(c for c, _ in ways)
    uses = pieces.expected_uses(pa.array(words[:-1]))
    assert np.allclose(uses, [*(want[p] for p in pieces.pieces), len(words) - 1])


def test_texts_are_counted_and_scored_whole(spark):
    rows = [(1, "The cat  sat\non the mat", True), (2, "the dog\tsat", True), (3, "THE Cat zzyzx", False), (4, None, False), (5, " \n", True),
            (6, "été the " * 3000, False), (2, "the dog\tsat", True)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id int, text string, train boolean, score string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = lattice.text_likelihood(docs, F.col("train"), path)
    assert got.columns == ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    tokens = {i: [*(t or "").lower().split(), "</s>"] for i, t, _ in rows}
    seen = Counter(w for i, _, train in rows if train for w in tokens[i])
    total = sum(seen.values())
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -1e6 < r.score < 0
    score = {r.doc_id: r.score for r in found}
    assert score[4] == score[5] > score[2] > score[3]


def test_word_chances_sum_to_one_after_any_text():
    """Drawing from the corpus or the text itself stays a distribution."""
    p = np.array([0.5, 0.3, 0.2])
    for before in ([0, 0, 0], [3, 1, 0]):
        have = [k for k in range(3) if before[k]]
        start = 0.0 if not have else lattice._drawn(np.log(p[have]), np.array(before)[have], np.array([0]), np.array([sum(before)]))[0]
        total = 0.0
        for k in range(3):
            count = np.array(before) + np.eye(3, dtype=int)[k]
            have = np.flatnonzero(count)
            total += np.exp(lattice._drawn(np.log(p[have]), count[have], np.array([0]), np.array([count.sum()]))[0] - start)
        assert np.allclose(total, 1, atol=1e-6)


def test_empty_and_unlearned_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id int, text string")
    assert lattice.text_likelihood(docs.limit(0), F.lit(True), path).count() == 0
    got = {r.doc_id: r for r in lattice.text_likelihood(docs, F.lit(False), path).collect()}
    assert (got[1].n_known, got[1].train_tokens, got[1].base_score) == (0, 0, 0.0) and got[1].score < got[2].score < 0
