"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A. Each pass over them sums the small matrix
QᵀQ of the rows as orthogonalised so far (at first A itself), whose Cholesky factor the next pass
solves away. The first factor is taken of a slightly shifted matrix, so that it exists however
badly conditioned A is. The product R of the factors gives A = QR, and the singular values and
right singular vectors of R are those of A: the components and their variances, to double
precision, without ever squaring A's condition number.

Vectors are whole numbers (see ``fixed_point``): their sums, and so the mean, are exact and do
not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import map_arrow, slices

#: Passes that orthogonalise; three reach machine precision.
PASSES = 3
#: Components whose standard deviation is below this share of the largest have no variance.
FLAT = 1e-10


def fixed_point(vector: str, scale: int, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of every entry; NULL for a vector with a missing or infinite one."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, cells: int,
            measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of a ``measure`` of blocks of rows, which has ``cells`` numbers."""
    def run(batches):
        total = 0
        for batch in slices(batches, 4096):
            total = total + measure(_matrix(batch.column(0), width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells, dtype=np.int32)),
                                              pa.array(total.ravel())], names=["cell", "value"])

    parts = map_arrow(vectors.select("vector"), run, f"cell int, value {kind}")
    found = np.zeros(cells, np.int64 if kind == "long" else np.float64)
    for r in parts.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        found[r.cell] = r.value
    return found


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram`` plus a shift, which grows until there is one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


@dataclass
class Whitening:
    """Components of a table of vectors. ``directions`` holds one unit vector a column."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / self.deviations)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Up to ``components`` leading components of the column ``vector`` (array of whole numbers).

    Null vectors are left out. All others must have one length. Returns None for an empty table;
    there are fewer components if the vectors vary in fewer directions, none if all are equal.
    """
    vectors = vectors.filter("vector IS NOT NULL")
    size = F.size("vector")
    n, width, longest = vectors.agg(F.count(F.lit(1)), F.min(size), F.max(size)).first()
    if not n:
        return None
    if width != longest:
        raise ValueError(f"vectors have {width} to {longest} entries")
    sums = _summed(vectors, width, width, lambda x: x.sum(0), "long")
    model = Whitening(n, sums, np.eye(width), np.ones(width), np.ones(width))
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = model.centred(x)
        for factor in factors:
            q = _solve(q, factor)
        return q.T @ q

    r = np.eye(width)
    for turn in range(PASSES):
        found = _summed(vectors, width, width * width, gram, "double").reshape(width, width)
        if not turn and not np.trace(found):
            return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
        rounding = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2
        factors = [*factors, _factor(found, 0.0 if turn else rounding * np.linalg.norm(found, 2))]
        r = factors[-1] @ r
    _, spread, directions = np.linalg.svd(r)
    keep = np.flatnonzero(spread > FLAT * spread[0])[:components]
    chosen = directions[keep].T
    chosen = chosen * np.sign(chosen[np.abs(chosen).argmax(0), np.arange(len(keep))])
    model = Whitening(n, sums, chosen, spread[keep] / np.sqrt(n),
                      spread[keep] ** 2 / (spread ** 2).sum())
    k = len(keep)
    check = _summed(vectors, width, k * k, lambda x: (w := model.whitened(x)).T @ w, "double")
    model.identity_error = float(np.abs(check.reshape(k, k) / n - np.eye(k)).max())
    return model


def _squares(gaps: np.ndarray) -> list[int | None]:
    """Exact sums of squares a row; None beyond 64 bits."""
    if float(np.abs(gaps).max(initial=0)) ** 2 * gaps.shape[1] < 2 ** 62:
        return (gaps * gaps).sum(1).tolist()
    exact = [sum(g * g for g in row) for row in gaps.tolist()]
    return [s if s < 2 ** 63 else None for s in exact]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every vector (vec_id, vector): one row per vector and component.

    ``component`` counts from 1 by falling variance. ``whitened`` is the centred vector's projection
    over the component's standard deviation, ``explained`` the component's share of the variance,
    ``identity_error`` the largest difference between the whitened covariance and the identity.
    ``n`` is the number of vectors and ``deviation`` the squared distance of n times the vector
    from the sum of all, exact, or NULL where 64 bits do not hold it.

    Null vectors give no rows, repeated rows are fitted and returned each. See ``fit_whitening``
    for vectors that vary in fewer directions; an empty table gives an empty result.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches):
        width, k = len(model.sums), len(model.deviations)
        for batch in slices(batches, 4096):
            x = _matrix(batch.column(1), width)
            squares = np.repeat(np.array(_squares(model.n * x - model.sums), object), k)
            yield pa.RecordBatch.from_arrays([
                pa.array([v for v in batch.column(0).to_pylist() for _ in range(k)], pa.int64()),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, model.n)), pa.array(squares.tolist(), pa.int64()),
                pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * k, model.identity_error))],
                names=[c.split()[0] for c in schema.split(", ")])

    rows = vectors.filter("vector IS NOT NULL").select(F.col("vec_id").cast("long"), "vector")
    return map_arrow(rows, run, schema)
