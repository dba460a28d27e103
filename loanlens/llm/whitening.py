"""Whitening of embeddings: centred, rotated onto principal components and scaled to unit variance.

The scatter matrix of the centred vectors is summed over all tasks.  Its pivoted
Cholesky factor shows the rank; one-sided Jacobi rotations make the factor's
columns orthogonal, whose norms then give the eigenvalues and whose directions
the components.  Working on the factor keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.sources.warehouse import new_run_dir

LARGEST = (1 << 63) - 1


def scaled(vector: Column | str, scale: int) -> Column:
    """Whole numbers floor(scale * entry) of a vector; too large ones become the largest long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return F.coalesce(~odd, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor L with L @ L.T = scatter, one column for each dimension of its span.

    Each step takes the largest variance left; what is left below rounding
    error is no dimension.  Rows stand in the order of the input, so L is
    triangular up to the order of its rows.
    """
    left = np.diag(scatter).copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros((len(left), 0))
    for _ in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            break
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left < 0] = 0.0  # rows that were pivots before
        factor = np.column_stack([factor, column])
        left = left - column**2
        left[pivot] = -1.0
    return factor


def jacobi(factor: np.ndarray, tolerance: float = 1e-15, most_sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit components as columns) of factor @ factor.T, largest first.

    Pairs of columns are rotated until all are orthogonal.  A sweep meets every
    pair once, in rounds of pairs that share no column and are rotated together.
    """
    columns = factor.T.copy()
    n = len(columns)
    ring = list(range(n + n % 2))
    for _ in range(most_sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(ring) - 1):
            pairs = [(a, b) for a, b in zip(ring[: len(ring) // 2], reversed(ring)) if max(a, b) < n]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            i, j = np.array(pairs).T
            x, y = columns[i], columns[j]
            xx, yy, xy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, x), (y, y), (x, y)))
            size = np.sqrt(xx * yy)
            cosine = np.divide(np.abs(xy), size, out=np.zeros_like(xy), where=size > 0)
            worst = max(worst, cosine.max())
            turn = cosine > tolerance
            zeta = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            columns[i], columns[j] = cos[:, None] * x - sin[:, None] * y, sin[:, None] * x + cos[:, None] * y
        if worst <= tolerance * len(factor):
            break
    norms = np.sqrt((columns**2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns[order] / norms[order, None]).T


@dataclass
class Whitening:
    """Fitted on n vectors: their sums per dimension, eigenvalues and components (columns) of the covariance, and its trace."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, x: np.ndarray, most: int) -> np.ndarray:
        """Coordinates of vectors (rows) on the first components, each of unit variance."""
        return (x - self.mean) @ self.components[:, :most] / np.sqrt(self.eigenvalues[:most])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums)**2 of each row of whole numbers, exactly; None if it is no long."""
        largest = self.n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, self.sums), default=0)
        if len(self.sums) * largest**2 <= LARGEST:
            return ((self.n * x - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * c - s) ** 2 for c, s in zip(row, self.sums)) for row in x.tolist()]
        return [e if e <= LARGEST else None for e in exact]


def column_sums(vectors: DataFrame) -> list[int]:
    """Exact sum of each dimension of whole-number vectors (x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                safe = np.abs(x.astype(float)).max(initial=0) * len(x) < LARGEST / 2
                total = total + (x if safe else x.astype(object)).sum(axis=0).astype(object)
        sums = [str(s) for s in np.atleast_1d(total)] if isinstance(total, np.ndarray) else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.string())], ["i", "s"])

    rows = vectors.mapInArrow(run, "i int, s string").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    return [int(r.s) for r in sorted(rows.collect())]  # one row per dimension


def scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum of the products of every two centred dimensions of the vectors (x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix(batch.column("x")) - mean if batch.num_rows else np.zeros((0, len(mean)))
            total += centred.T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "s"])

    out = np.zeros((len(mean), len(mean)))
    for r in vectors.mapInArrow(run, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.s  # one row per pair of dimensions
    return out


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on whole-number vectors of one length (x); None without any."""
    n = vectors.count()
    if not n:
        return None
    fitted = Whitening(n, column_sums(vectors), np.zeros(0), np.zeros((0, 0)), 0.0)
    scatter = scatter_matrix(vectors, fitted.mean)
    values, components = jacobi(pivoted_cholesky(scatter))
    return Whitening(n, fitted.sums, values / n, components, float(np.trace(scatter)) / n)


def whitened(vector: Column | str, fitted: Whitening, most: int) -> Column:
    """(deviation, coordinates) of a whole-number vector: on up to ``most`` components, each of unit variance."""

    @F.arrow_udf("struct<deviation:long,coordinates:array<double>>")
    def run(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors) if len(vectors) else np.zeros((0, len(fitted.sums)), np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(fitted.deviations(x), pa.int64()), pa.array(list(fitted.project(x, most)), pa.list_(pa.float64()))],
            ["deviation", "coordinates"],
        )

    return run(vector)


def identity_error(coordinates: DataFrame, n: int) -> float:
    """Largest absolute entry of (covariance - identity) of the first ``n`` coordinates (column c)."""
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    row = coordinates.agg(*[F.covar_pop(F.col("c")[i], F.col("c")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whiten_embeddings(rows: DataFrame, key: str, vector: str, scale: int = 256, most: int = 4) -> DataFrame:
    """Whitened coordinates of every row on up to ``most`` components, one row each.

    Entries become whole numbers floor(scale * entry), and the whitening is
    fitted on each distinct vector once.  Returns (key, component, n, deviation,
    whitened, explained, identity_error); see ``Whitening`` for n and deviation.
    Rows whose vector is NULL or holds a NULL or an infinite entry or NaN are
    left out.  Vectors shorter than the longest count as filled up with zeros.
    Components without variance are left out, so equal vectors give no rows.
    """
    spark = rows.sparkSession
    x = rows.filter(usable(vector)).select(F.col(key).alias("key"), scaled(vector, scale).alias("x"))
    lengths = x.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if lengths.least != lengths.most:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(lengths.most) - F.size("x"))
        x = x.select("key", F.concat("x", zeros).alias("x"))
    # Several passes read the distinct vectors; as a Parquet table their small numbers take little room.
    path = f"{new_run_dir(spark, 'whitening')}/distinct"
    x.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    fitted = fit_whitening(distinct) if lengths.most else None
    most = min(most, len(fitted.eigenvalues)) if fitted else 0
    if not most:
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select(F.col(key), F.from_json(F.lit(None).cast("string"), schema).alias("w")).limit(0).select(key, "w.*")
    error = identity_error(distinct.select(whitened("x", fitted, most).alias("w")).select(F.col("w.coordinates").alias("c")), most)
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues[:most]])
    return (
        x.select("key", whitened("x", fitted, most).alias("w"))
        .select("key", "w.deviation", F.posexplode("w.coordinates").alias("i", "whitened"))
        .select(
            F.col("key").alias(key), (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
            "whitened", F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
