"""Whitening of vectors: uncorrelated components of unit variance.

The components come from the singular values of the centred vectors, not from their
covariance, whose rounding errors would swamp small variances. The vectors stay on the
executors; a few passes of shifted Cholesky QR (Fukaya et al., "Shifted Cholesky QR for
computing the QR factorization of ill-conditioned matrices") find the triangular factor.
Each pass adds up the products of the rows' entries, takes the Cholesky factor of that small
matrix and makes the rows more orthogonal by solving with it. The product of the factors has
the singular values and right singular vectors of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.llm.vectors import matrix, vector_column

#: Passes end when each direction is this close to unit length or has no length at all.
ORTHOGONAL, NO_LENGTH = 1e-6, 1e-13
MOST_PASSES = 8


@dataclass(frozen=True)
class Whitening:
    """Components of a set of vectors, by falling variance.

    ``sums`` are the entries' sums over the ``n`` vectors, ``variances`` those of the
    components (divisor ``n``), ``total_variance`` that of all entries together, and
    ``directions`` has a unit vector for each component in its columns.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n times the distance of each entry from its mean; exact for whole numbers."""
        return rows * self.n - self.sums

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) / self.n @ (self.directions / np.sqrt(self.variances))


def _products(df: DataFrame, column: str, transform: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The products of all pairs of columns of the transformed rows, each summed over the rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = transform(matrix(batch[column]))
                total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "product": total[i, j]})

    sums = df.select(column).mapInArrow(add, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    found, total = sums.toPandas(), np.zeros((size, size))
    total[found["i"], found["j"]] = total[found["j"], found["i"]] = found["product"]
    return total


def _factor(products: np.ndarray, n: int, first: bool) -> np.ndarray:
    """The upper Cholesky factor, of a slightly larger matrix where rounding could make the
    given one indefinite."""
    size = len(products)
    if not first:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:  # a direction without variance
            pass
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(products, 2)
    return np.linalg.cholesky(products + min(shift, 1e-3 * np.trace(products)) * np.eye(size)).T


def fit_whitening(df: DataFrame, column: str, components: int) -> Whitening:
    """The first ``components`` components of a column of vectors of equal length.

    ``df`` is read several times, so it should be a stored table. Its entries may be whole
    numbers, which are then summed exactly. Components without variance are left out: an
    empty table, or equal vectors, have none. The driver holds matrices of the vectors'
    length squared.
    """
    entries = df.select(F.posexplode(column).alias("at", "entry")).groupBy("at").agg(F.sum("entry"), F.count("*"))
    found = sorted(map(tuple, entries.collect()))
    if not found:
        return Whitening(0, np.empty(0), np.empty(0), np.empty((0, 0)), 0.0)
    n, size, sums = found[0][2], len(found), np.array([row[1] for row in found])

    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = ((rows * n - sums) / n).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    products = _products(df, column, orthogonal, size)
    if not products.any():
        return Whitening(n, sums, np.empty(0), np.empty((size, 0)), 0.0)
    while True:
        factors.append(_factor(products, n, first=not factors))
        products = _products(df, column, orthogonal, size)
        left, turned = np.linalg.eigh(products)
        if len(factors) == MOST_PASSES or not ((left > NO_LENGTH) & (left < 1 - ORTHOGONAL)).any():
            break
    # The products are now those of orthogonal directions: near 1, or 0 without variance.
    whole = np.sqrt(np.where(left > 0.5, left, 0))[:, None] * turned.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, singular, directions = np.linalg.svd(whole)
    real = min(components, int((left > 0.5).sum()))
    variances = singular**2 / n
    return Whitening(n, sums, variances[:real], directions[:real].T, float(variances.sum()))


def identity_error(df: DataFrame, column: str, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the unit matrix, measured
    over all rows; 0 without components."""
    size = len(model.variances)
    if not size:
        return 0.0

    def with_one(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([model.apply(rows), np.ones(len(rows))])

    products = _products(df, column, with_one, size + 1) / model.n
    means = products[-1, :-1]
    return float(np.abs(products[:-1, :-1] - np.outer(means, means) - np.eye(size)).max())


def whiten(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``df`` with ``column`` replaced by two others: ``whitened``, the vector's components,
    and ``deviation``, the squared distance from the mean times the square of ``n``.

    For whole numbers ``deviation`` is exact, and null where it needs more than 64 bits.
    """
    kept = [c for c in df.columns if c not in (column, "whitened", "deviation")]
    whole = isinstance(df.schema[column].dataType.elementType, (T.IntegerType, T.LongType))
    schema = T.StructType([df.schema[c] for c in kept])
    schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.LongType() if whole else T.DoubleType())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch[column])
            far = model.centred(rows)
            rough = np.square(far.astype(float)).sum(axis=1)
            deviation = pa.array(np.square(far).sum(axis=1), mask=rough > 9.2e18) if far.dtype.kind == "i" else pa.array(rough)
            found = {c: batch[c] for c in kept} | {"whitened": vector_column(model.apply(rows)), "deviation": deviation}
            yield pa.RecordBatch.from_pydict(found)

    return df.select(*kept, column).mapInArrow(apply, schema)
