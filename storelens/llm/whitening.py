"""Whitening of vectors along the leading eigenvectors of their covariance.

The covariance matrix is never formed. Each step of the block Jacobi-Davidson
method multiplies it with a few vectors in one distributed pass over the
centred rows. Corrections to all open eigenvectors come from MINRES, whose
steps share their passes. Eigenvectors are locked once their residual is down
to rounding errors.

Vectors are whole numbers, so counts, sums and deviations are exact and rows
are centred without rounding before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus, settled
from storelens.llm.vectors import finite, list_matrix

COMPONENTS = 32
INNER_STEPS = 3          # MINRES steps per correction
LARGEST_BASIS = 8        # times the components; a larger basis starts again from its best vectors
_EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``.

    ``product`` gets all columns at once; each has an operator of its own.
    """
    tiny = np.finfo(float).tiny
    x, w, w_old, before, last = (np.zeros_like(right) for _ in range(5))
    last, y = right, right
    size = np.linalg.norm(right, axis=0)
    left, old, d_bar, e, c, s = size, np.ones_like(size), 0 * size, 0 * size, -np.ones_like(size), 0 * size
    for step in range(steps):
        v = y / np.maximum(size, tiny)
        y = product(v)
        if step:
            y = y - size / np.maximum(old, tiny) * before
        a = (v * y).sum(axis=0)
        y = y - a / np.maximum(size, tiny) * last
        before, last, old, size = last, y, size, np.linalg.norm(y, axis=0)
        e_old, delta, g_bar = e, c * d_bar + s * a, s * d_bar - c * a
        e, d_bar = s * size, -c * size
        g = np.maximum(np.hypot(g_bar, size), tiny)
        c, s = g_bar / g, size / g
        w, w_old = (v - e_old * w_old - delta * w) / g, w
        x = x + c * left * w
        left = s * left
    return x


def _new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions of the vectors outside the basis."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    q, r = np.linalg.qr(vectors)
    q = q[:, np.abs(np.diag(r)) > 1e-8]
    return np.linalg.qr(q - basis @ (basis.T @ q))[0]


def leading_eigenvectors(product: Product, dimensions: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric
    operator without negative eigenvalues, by block Jacobi-Davidson."""
    count = min(count, dimensions)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, count)))[0]
    image = product(basis)
    while True:
        middle = basis.T @ image
        value, turn = np.linalg.eigh((middle + middle.T) / 2)
        value, turn = value[::-1][:count], turn[:, ::-1]
        ritz, moved = basis @ turn[:, :count], image @ turn[:, :count]
        residual = moved - ritz * value
        open_ = np.linalg.norm(residual, axis=0) > dimensions * _EPS * max(value[0], 0)  # the others are locked
        if not open_.any() or basis.shape[1] == dimensions:
            break
        if basis.shape[1] + open_.sum() > LARGEST_BASIS * count:
            keep = turn[:, :2 * count]
            basis, image = basis @ keep, image @ keep

        def outside(x):
            return x - ritz @ (ritz.T @ x)

        shift = value[open_]
        correction = minres(lambda v: outside(product(outside(v)) - shift * outside(v)), -outside(residual[:, open_]), INNER_STEPS)
        new = _new_directions(correction, basis)[:, :dimensions - basis.shape[1]]
        if not new.shape[1]:  # corrections lie in the basis: go on in any new direction
            new = _new_directions(np.random.default_rng(basis.shape[1]).standard_normal((dimensions, 1)), basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    ritz = np.linalg.qr(ritz)[0]
    middle = ritz.T @ product(ritz)  # a fresh product, free of what the basis has gathered
    value, turn = np.linalg.eigh((middle + middle.T) / 2)
    ritz = ritz @ turn[:, ::-1]
    sign = np.sign(ritz[np.abs(ritz).argmax(axis=0), np.arange(count)])
    return value[::-1], ritz * sign


@dataclass
class Whitening:
    n: int
    sums: np.ndarray       # exact, per dimension
    trace: float
    values: np.ndarray     # eigenvalues of the covariance, falling
    vectors: np.ndarray    # dimensions x components
    identity_error: float  # largest entry of the whitened covariance less the identity

    def deviations(self, column: pa.Array) -> np.ndarray:
        """n times the centred rows, exact."""
        return self.n * list_matrix(column, len(self.sums)) - self.sums

    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def _summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all batches; tasks send one array each."""
    def add(batches):
        total = sum((part(b) for b in batches if len(b)), np.zeros(shape))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    out = np.zeros(int(np.prod(shape)))
    for cell, value in rows.select("vector").mapInArrow(add, "cell long, value double").groupBy("cell").sum("value").collect():
        out[cell] = value
    return out.reshape(shape)


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the column ``vector`` (arrays of whole numbers) of all rows.

    Directions without variance can't be scaled to one and are no components.
    None if there is no row.
    """
    place = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect()
    n = rows.count()
    if not n:
        return None
    sums = np.zeros(max([0, *(r["at"] + 1 for r in place)]), np.int64)
    for r in place:  # one row per dimension
        sums[r["at"]] = r["sum"]
    model = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((len(sums), 0)), 0.0)

    def product(vectors: np.ndarray) -> np.ndarray:
        def part(batch):
            centred = model.deviations(batch.column("vector")) / n
            return centred.T @ (centred @ vectors)
        return _summed(rows, part, vectors.shape) / n

    model.trace = float(_summed(rows, lambda b: ((model.deviations(b.column("vector")) / n) ** 2).sum(keepdims=True)[0], (1,))[0]) / n
    if not model.trace:
        return model
    values, vectors = leading_eigenvectors(product, len(sums), components)
    real = values > 4 * len(sums) * _EPS * values[0]
    model.values, model.vectors = values[real], vectors[:, real]
    scaled = model.scaled()

    def covariance(batch):
        white = model.deviations(batch.column("vector")) / n @ scaled
        return white.T @ white
    model.identity_error = float(np.abs(_summed(rows, covariance, (scaled.shape[1],) * 2) / n - np.eye(scaled.shape[1])).max())
    return model


def whiten(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``:
    one row for each row of ``id, vector`` and component.

    ``deviation`` is the exact sum of squares of n x - sum over the dimensions,
    null where it exceeds a long. Without rows or variance the result is empty.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema)
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches):
        model, count = sent.value, len(sent.value.values)
        for batch in batches:
            deviation = model.deviations(batch.column("vector"))
            fits = (deviation.astype(float) ** 2).sum(axis=1) < 9.2e18
            white = deviation / model.n @ model.scaled()
            each = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), model.n)), pa.array((deviation ** 2).sum(axis=1)[each], mask=~fits[each]), pa.array(white.ravel()),
                pa.array(np.tile(model.values / model.trace, len(batch))), pa.array(np.full(len(each), model.identity_error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("id", "vector").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings on up to 32 whitened components.

    Components are scaled by 64 to whole numbers and moved by a million, the
    kind of offset under which a covariance that is centred too late loses all
    its digits.
    """
    rows = settled(read_corpus(spark, folder, "embeddings").where(finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector")))
    return whiten(rows, fit(rows)).withColumnRenamed("id", "vec_id")
