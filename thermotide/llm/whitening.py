"""Whitening of vectors by spectrum slicing.

Whitened vectors have uncorrelated components of variance one.  They need the
leading eigenvectors of the covariance.  For a symmetric matrix A and a number
s, the factors of A - sI = L D L' tell by the signs of D how many eigenvalues
lie below s.  Such counts halve an interval until it holds one eigenvalue only;
Rayleigh quotient iteration then finds it in a few steps, and two more counts
certify that it is the one with the wanted number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Pivots of at least this share of the largest entry need no partner (Bunch and Kaufman's constant).
_ALPHA = (1 + 17**0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``.

    Factors matrix - shift * I with the largest pivots, single or in pairs, so
    that no entry grows much; a pair's two by two block has one negative sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    negative = 0
    while len(a):
        size = np.abs(a)
        p, q = np.unravel_index(size.argmax(), size.shape)
        d = size.diagonal().argmax()
        if size[p, q] == 0:
            break
        pivots = [d] if size[d, d] >= _ALPHA * size[p, q] else [p, q]
        block = a[np.ix_(pivots, pivots)]
        negative += int(block[0, 0] < 0) if len(pivots) == 1 else 1
        others = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(others, pivots)]
        a = a[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return negative


def _refined(
    matrix: np.ndarray, low: float, high: float, found: np.ndarray, close: float
) -> tuple[float, np.ndarray] | None:
    """An eigenpair near the middle of low and high by Rayleigh quotient iteration; None if it strays.

    ``found`` holds the vectors known already; iterates are kept at right angles to them.
    """
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    shift = (low + high) / 2
    for _ in range(12):
        shifted = matrix - shift * np.eye(len(matrix))
        # An exact eigenvalue makes the system singular; a shift within rounding does not matter.
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + close * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= close:
            return value, vector
        if high - low > close and low <= value <= high:
            shift = value
    return None


def leading_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out.  Where several
    are equal, any vectors at right angles in their common space will do.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    close = top * size * 4 * np.finfo(float).eps
    values, vectors = np.zeros(0), np.zeros((0, size))
    known = {0.0: 0, 2 * top: size}  # Eigenvalues below each shift tried so far.

    def below(shift: float) -> int:
        if shift not in known:
            known[shift] = count_below(matrix, shift)
        return known[shift]

    for rank in range(1, min(number, size - below(16 * close)) + 1):
        # The wanted eigenvalue is the first of which size - rank lie below.
        low = max(s for s, n in known.items() if n <= size - rank)
        high = min(s for s, n in known.items() if n > size - rank)
        while high - low > close and below(high) - below(low) > 1:
            middle = (low + high) / 2
            low, high = (low, middle) if below(middle) > size - rank else (middle, high)
        while True:
            pair = _refined(matrix, low, high, vectors, 4 * close)
            if pair and below(pair[0] - 8 * close) <= size - rank < below(pair[0] + 8 * close):
                break
            if high - low <= close / 8:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {rank}")
            middle = (low + high) / 2
            low, high = (low, middle) if below(middle) > size - rank else (middle, high)
        values, vectors = np.append(values, pair[0]), np.vstack([vectors, pair[1]])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: ``axes @ (x - sums / rows)``; its size depends on the dimensions alone."""

    rows: int
    sums: tuple  # per dimension, exact for vectors of whole numbers
    values: np.ndarray  # leading eigenvalues of the covariance
    trace: float
    axes: np.ndarray  # unit eigenvectors over the roots of their eigenvalues

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; of whole numbers the large part is taken off exactly."""
        if vectors.dtype == np.int64:
            whole = np.array([s // self.rows for s in self.sums], dtype=np.int64)
            rest = np.array([s % self.rows for s in self.sums], dtype=float) / self.rows
            return (vectors - whole) - rest
        return vectors - np.array(self.sums, dtype=float) / self.rows


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(vectors: DataFrame, column: str, prepared, width: int) -> np.ndarray:
    """The sum of x x' over all vectors x, after ``prepared``; one small matrix leaves each task."""

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = prepared(batch[column])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "value": total.ravel()})

    sums = vectors.select(column).mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for row in sums.collect():
        total[row["at"]] = row["value"]
    return total.reshape(width, width)


def usable(vector: Column) -> Column:
    """Whether a vector is not null and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~bad, F.lit(False)) & (F.size(vector) > 0)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from all usable vectors of the commonest length; None if there are none.

    Vectors may hold floating-point or whole numbers.  Only sums reach the
    driver, one number for each pair of dimensions.
    """
    good = vectors.where(usable(F.col(vector_col)))
    common = good.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, rows = common["width"], common["count"]
    good = good.where(F.size(vector_col) == width)
    sums = dict(good.select(F.posexplode(vector_col)).groupBy("pos").agg(F.sum("col")).collect())
    model = Whitening(rows, tuple(sums[i] for i in range(width)), np.zeros(0), 0.0, np.zeros((0, width)))
    covariance = _products(good, vector_col, lambda x: model.centred(_matrix(x, width)), width) / rows
    values, axes = leading_eigenpairs(covariance, components)
    return Whitening(rows, model.sums, values, float(np.trace(covariance)), axes / np.sqrt(values)[:, None])


def whiten(vectors: DataFrame, model: Whitening | None, vector_col: str = "embedding", name: str = "whitened") -> DataFrame:
    """vectors with column ``name``, an array of as many numbers as the model has components.

    It is null where the vector is null, holds null or non-finite numbers, or
    has another length than those learned from, and everywhere without a model.
    A column of that name is replaced.  Repeated rows are whitened one by one.
    """
    if model is None:
        return vectors.withColumn(name, F.lit(None).cast("array<double>"))
    width = len(model.sums)

    @F.arrow_udf("array<double>")
    def of(column: pa.Array) -> pa.Array:
        given = np.asarray(column.is_valid())
        flat = (model.centred(_matrix(column, width)) @ model.axes.T).ravel()
        ends = np.concatenate([[0], np.cumsum(given) * len(model.axes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~given, False)), pa.array(flat))

    fits = usable(F.col(vector_col)) & (F.size(vector_col) == width)
    return vectors.withColumn(name, of(F.when(fits, F.col(vector_col))))


def identity_error(whitened: DataFrame, model: Whitening | None, name: str = "whitened") -> float | None:
    """The largest entry of the whitened vectors' covariance less the identity, measured over all of them."""
    if model is None or not len(model.values):
        return None
    width = len(model.values)
    given = whitened.where(F.col(name).isNotNull())
    sums = given.select(F.posexplode(name)).groupBy("pos").agg(F.avg("col")).collect()
    means = np.array([mean for _, mean in sorted(sums)])
    covariance = _products(given, name, lambda x: _matrix(x, width) - means, width) / model.rows
    return float(np.abs(covariance - np.eye(width)).max())
