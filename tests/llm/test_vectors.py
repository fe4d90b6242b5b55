"""Hard negatives and whitening against brute force, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import hard_negatives, whitening

ROW = "id long, label int, vector array<long>"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.integers(-60, 60, (12, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 12] + rng.integers(-4, 5, 6)).tolist()) for i in range(600)]
    rows += [(i, i % 3, rows[7][2]) for i in range(600, 800)]  # many copies of one vector
    return [*rows, (800, 1, [0] * 6), (801, 1, [1, 2])]


def expected_negatives(rows, anchors):
    width = max(len(v) for _, _, v in rows)
    x = np.array([v + [0] * (width - len(v)) for _, _, v in rows])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], r, ids[i], score[p], score[i]) for r, i in enumerate(fits[:3], 1)}
    return {tuple(map(int, r)) for r in out}


@pytest.mark.parametrize("group,tree", [(hard_negatives.GROUP, hard_negatives.TREE), (20, 7)])
def test_negatives_match_brute_force(spark, rows, monkeypatch, group, tree):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    monkeypatch.setattr(hard_negatives.spanning_trees, "__defaults__", (tree,))
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), rows[10]]
    items = spark.createDataFrame(rows + odd, ROW).withColumn("score", F.lit("x")).repartition(5)
    found = hard_negatives.hard_negatives(items, F.col("id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == expected_negatives(rows, range(0, 1000, 20))
    assert found.count() == found.distinct().count()


def test_bounds_save_scores(rows):
    near = [r for r in rows if r[0] % 12 == 3 and r[0] < 600]
    x = np.array([r[2] for r in near + [r for r in rows if r[0] < 600]])
    ids = np.arange(len(x))
    anchors = {"id": ids[:len(near)], "label": ids[:len(near)] * 0, "vector": x[:len(near)]}
    best = (x @ x[:len(near)].T).max(axis=0)[:, None]
    computed = hard_negatives.scan(anchors, hard_negatives.spanning_trees(anchors["vector"]),
                                   hard_negatives.Slots(best * 9 // 10, best, 5, True), ids, ids * 0, x)
    assert computed < len(near) * len(x) / 2


def test_no_anchor_or_row_gives_no_negative(spark, rows):
    items = spark.createDataFrame(rows, ROW)
    assert hard_negatives.hard_negatives(items, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(items.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(items.where("id = 3"), F.lit(True)).count() == 0


def test_large_numbers_stay_exact(spark):
    big = 3_000_000_019
    items = spark.createDataFrame([(1, 0, [big]), (2, 0, [big - 1]), (3, 1, [big * 9 // 10])], ROW)
    first = hard_negatives.hard_negatives(items, F.col("id") == 1).first()
    assert (first.positive_score, first.negative_score) == (big * (big - 1), big * (big * 9 // 10))


@pytest.mark.parametrize("dimensions,count", [(5, 5), (200, 6), (40, 32)])
def test_eigenvectors_match_a_dense_solver(dimensions, count):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    value = np.sort(rng.random(dimensions))[::-1] ** 4
    matrix = turn * value @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda v: matrix @ v, dimensions, count)
    assert np.abs(found - value[:count]).max() < 1e-13
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12


def test_inner_solver_solves_symmetric_systems():
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((8, 8))
    matrix, right = matrix + matrix.T, rng.standard_normal((8, 3))
    assert np.abs(whitening.minres(lambda v: matrix @ v, right, 8) - np.linalg.solve(matrix, right)).max() < 1e-6


def test_whitened_rows_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((300, 4)) * [50, 20, 5, 0]).astype(np.int64) + 10 ** 9  # one dimension is constant
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, vector array<long>").repartition(4)
    out = whitening.whiten(rows, whitening.fit(rows)).toPandas()
    white = out.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert white.shape == (300, 3) and np.abs(white.T @ white / 300 - np.eye(3)).max() < 1e-9
    off = 300 * x - x.sum(axis=0)
    assert out.groupby("id").deviation.first().tolist() == (off ** 2).sum(axis=1).tolist()
    assert out.identity_error.max() < 1e-9 and abs(out[out.id == 0].explained.sum() - 1) < 1e-12


def test_rows_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, vector array<long>")
    for rows in (same, same.where("id = 1"), same.limit(0), spark.createDataFrame([(1, [])], same.schema)):
        assert whitening.whiten(rows, whitening.fit(rows)).count() == 0
