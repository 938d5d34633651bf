"""Whitens embeddings: leading principal components, each scaled to variance one.

Entries are counted in steps of 1/64, so sums and products are whole numbers and do
not depend on how the rows are spread over tasks.  Only the means and one matrix of
the size of a vector reach the driver.  There the spectrum is sliced: the signs of
the pivots in L D L^T of the shifted covariance tell how many eigenvalues lie above
the shift (Sylvester's law of inertia), and bisection narrows an interval until it
holds one.  Rayleigh quotient iteration then finds the eigenvector, and two more
counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import read

STEPS = 64
ZERO = 1_000_000
LARGEST = 2.0**30
BLOCK = 512
_TINY = np.finfo(float).tiny
_ROUNDING = 1e-13


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(v), v[0])
        if length:
            v[0] += length
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] = -length
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each shift: the positive pivots of L D L^T."""
    pivots = diagonal[0] - shifts
    count = (pivots > 0).astype(int)
    for value, b in zip(diagonal[1:], beside, strict=True):
        pivots = value - shifts - b * b / np.where(np.abs(pivots) < _TINY, _TINY, pivots)
        count += pivots > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues within rounding of zero have no direction to scale and are left out.
    Equal ones get orthogonal vectors of their common space.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((size, 0))
    bands, slack = tridiagonal(matrix), _ROUNDING * trace
    margin = size * slack
    above = lambda *shifts: count_above(*bands, np.array(shifts))
    most = min(most, above(margin)[0])
    values, vectors = np.zeros(most), np.zeros((size, most))
    start = np.random.default_rng(1)
    for number in range(most):
        low, high = 0.0, trace + slack
        alone = found = False
        while not found:
            middle = (low + high) / 2
            if above(middle)[0] > number:
                low = middle
            else:
                high = middle
            if not alone and high - low > slack:
                n_low, n_high = above(low, high)
                alone = n_low == number + 1 and n_high == number
                if not alone:
                    continue
            value, vector = _rayleigh(matrix, (low + high) / 2, start.normal(size=size), vectors[:, :number], slack)
            found = above(value - margin)[0] > number >= above(value + margin)[0]
            if not found and high - low <= slack:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number + 1}")
        values[number], vectors[:, number] = value, vector
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors already ``found``."""
    unit = np.eye(len(matrix))
    for _ in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + slack) * unit, vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        shift = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - shift * vector) <= slack / 10:
            break
    return shift, vector


@dataclass
class Whitening:
    """Means and scaled directions of one fit; ``middle`` are the means rounded, ``rest`` what rounding left, times ``n``."""

    n: int
    middle: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest / self.n) @ self.scaled

    def deviations(self, centred: np.ndarray) -> list[int]:
        """Sum over the dimensions of ``(n * x - sum of x) ** 2``, exactly."""
        largest = self.n * (int(np.abs(centred).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * centred.shape[1] < 2**63 else object
        return ((centred.astype(kind) * self.n - self.rest.astype(kind)) ** 2).sum(1).tolist()


def _blocks(column: pd.Series, middle: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(0, len(column), BLOCK):
        yield np.stack(column.iloc[i:i + BLOCK]).astype(np.int64) - middle


def _exact_products(block: np.ndarray) -> np.ndarray:
    """``block.T @ block`` without rounding."""
    small = int(np.abs(block).max(initial=0)) ** 2 * len(block) < 2**53
    rows = block.astype(float if small else object)
    products = rows.T @ rows
    return products.astype(np.int64).astype(object) if small else products


def _total(rows: DataFrame, matrices, kind: str, size: int) -> np.ndarray:
    """The sum of the matrices that ``matrices`` makes of every partition; they must be symmetric."""
    found = rows.mapInPandas(matrices, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    out = np.zeros((size, size), object)
    for i, j, value in found:
        out[i, j] = out[j, i] = value
    return out


def _upper(matrix: np.ndarray, cast=lambda x: x) -> pd.DataFrame:
    i, j = np.triu_indices(len(matrix))
    return pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "value": [cast(x) for x in matrix[i, j]]})


def counted(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``_x``, their entries in steps of 1/64, without rows that cannot take part.

    Left out are vectors that are null, empty or of another length than most, and
    those that hold a null, an infinite entry, no number, or one of 2**30 or more.
    """
    entry = lambda c: F.when(F.abs(c.cast("double")) < LARGEST, F.floor(c.cast("double") * STEPS) + ZERO)
    usable = vectors.withColumn("_x", F.transform("embedding", entry)).filter((F.size("_x") > 0) & F.forall("_x", lambda x: x.isNotNull()))
    lengths = usable.groupBy(F.size("_x").alias("_size")).count().orderBy(F.desc("count"), F.desc("_size")).first()
    return usable.filter(F.size("_x") == (lengths["_size"] if lengths else 0))


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Means and leading components of all ``rows`` (see :func:`counted`); None without rows."""
    sums = rows.select(F.posexplode("_x")).groupBy("pos").agg(F.sum("col"), F.count(F.lit(1))).sort("pos").collect()
    if not sums:
        return None
    n, size = sums[0][2], len(sums)
    middle = np.array([(2 * total + n) // (2 * n) for _, total, _ in sums], np.int64)
    rest = np.array([total - n * int(m) for (_, total, _), m in zip(sums, middle, strict=True)], np.int64)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), object)
        for batch in batches:
            for block in _blocks(batch["_x"], middle):
                total += _exact_products(block)
        yield _upper(total, Decimal)

    exact = np.vectorize(int, otypes=[object])(_total(rows.select("_x"), products, "decimal(38,0)", size))
    whole = rest.astype(object)
    covariance = ((exact * n - np.outer(whole, whole)) / n**2).astype(float)
    values, vectors = leading_eigenpairs(covariance, components)
    return Whitening(n, middle, rest, values, vectors / np.sqrt(values), values / max(float(np.trace(covariance)), _TINY))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened rows' covariance minus the identity, measured on all ``rows``."""
    size = len(model.values)
    if not size:
        return 0.0

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for block in _blocks(batch["_x"], model.middle):
                own = np.column_stack([model.apply(block), np.ones(len(block))])
                total += own.T @ own
        yield _upper(total)

    total = _total(rows.select("_x"), products, "double", size + 1).astype(float) / model.n
    means = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(means, means) - np.eye(size)).max())


def whitened_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector of ``vectors`` (``vec_id, embedding``) and leading component.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    ``n`` vectors were fitted, ``deviation`` is n squared times the squared distance
    from the mean in steps of 1/64, ``explained`` the component's share of all
    variance.  Vectors that :func:`counted` leaves out get no row; repeated rows and
    ids count and return as often as they stand.  Where all vectors are equal there
    is nothing to scale and no row.
    """
    rows = counted(vectors.select("vec_id", "embedding"))
    model = fit_whitening(rows, components)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, block in enumerate(_blocks(batch["_x"], model.middle)):
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].iloc[i * BLOCK:(i + 1) * BLOCK].to_numpy(), "deviation": list(map(Decimal, model.deviations(block))),
                    "_whitened": list(model.apply(block))})

    n, error, shares = (model.n, identity_error(rows, model), model.explained.tolist()) if model else (0, 0.0, [])
    if not shares:
        rows = rows.limit(0)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), _whitened array<double>"
    found = rows.select("vec_id", "_x").mapInPandas(apply, schema).select("vec_id", "deviation", F.posexplode("_whitened").alias("_i", "whitened"))
    return found.select(
        "vec_id", (F.col("_i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("_i")).alias("explained"), F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every vector of ``embeddings``."""
    found = whitened_vectors(read(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
