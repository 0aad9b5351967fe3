"""Whitening of embeddings: their principal components, each scaled to variance one.

Spark sums the covariance over the distinct vectors. Its leading eigenvectors come from
contour integrals: solves with complex shifts on a circle around an interval of eigenvalues
project a block of vectors onto the eigenvectors inside, and a small eigenproblem in that
block extracts them. Counts of the eigenvalues above a shift, from the signs of pivots,
choose the intervals and prove that no eigenvector is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.quality import as_lists, as_matrix
from hirelens.llm.similar_texts import stored

SCALE, OFFSET, COMPONENTS = 64, 1_000_000, 16
LARGEST = 2.0**61
#: Eigenvalues in an interval, points on the upper half of its circle, and rounds with a block before it grows.
INTERVAL, NODES, ROUNDS = 8, 8, 12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of `a`, by reflections."""
    a, n = a.copy(), len(a)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            below = a[k + 1 :, k:]
            below -= 2 * np.outer(v, v @ below)
            right = a[k:, k + 1 :]
            right -= 2 * np.outer(right @ v, v)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above `shift`: as many as there are positive pivots."""
    tiny = np.finfo(float).tiny
    above, pivot = 0, 1.0
    for d, s in zip(diagonal - shift, [0.0, *squares], strict=True):
        pivot = d - s / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += pivot > 0
    return above


def intervals(count: Callable[[float], int], low: float, high: float) -> Iterator[tuple[float, float, int]]:
    """Cut (low, high] into intervals of at most INTERVAL eigenvalues, or more where they are equal but for rounding."""
    inside = count(low) - count(high)
    middle = (low + high) / 2
    if inside > INTERVAL and high - low > 1e-9 * high:
        yield from intervals(count, middle, high)
        yield from intervals(count, low, middle)
    elif inside:
        yield low, high, inside


def eigenvectors_within(a: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The eigenvectors of the `inside` eigenvalues in (low, high], as columns."""
    n, norm, rng = len(a), np.linalg.norm(a), np.random.default_rng(0)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + high) / 2, (high - low) / 2 + 1e-12 * norm
    turns = radius * np.exp(0.5j * np.pi * (1 + points))
    size = min(n, 2 * inside + 4)
    block = rng.standard_normal((n, size))
    for step in range(1, 1000):
        if size < n:
            solves = (w / 2 * (t * np.linalg.solve((centre + t) * np.eye(n) - a, block)).real for t, w in zip(turns, weights, strict=True))
            block = sum(solves)
        basis = np.linalg.qr(block)[0]
        values, small = np.linalg.eigh(basis.T @ a @ basis)
        block = basis @ small
        # the values nearest to the middle are those inside, up to rounding at the ends
        own = np.argsort(np.abs(values - centre), kind="stable")[:inside]
        residual = np.linalg.norm(a @ block[:, own] - block[:, own] * values[own], axis=0).max()
        none_missing = np.abs(values[own] - centre).max() <= radius + 1e-10 * norm
        if size == n or (none_missing and residual < 10 * n * np.finfo(float).eps * norm):
            return block[:, own]
        if step % ROUNDS == 0:  # too many eigenvalues lie close by
            size = min(n, 2 * size)
            block = np.hstack([block, rng.standard_normal((n, size - block.shape[1]))])
    raise AssertionError("a block of full size ends the loop")


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    There are fewer if the others are zero but for rounding.
    """
    diagonal, squares = tridiagonal(a)
    count = lambda shift: count_above(diagonal, squares, shift)
    high = float(np.abs(a).sum(1).max(initial=0)) * (1 + 1e-12)
    low = len(a) * np.finfo(float).eps * high
    k = min(k, count(low)) if high else 0
    if not k:
        return np.empty(0), np.empty((len(a), 0))
    top = high
    while count(low) > k and top - low > 1e-12 * high:
        middle = (low + top) / 2
        low, top = (middle, top) if count(middle) >= k else (low, middle)
    found = np.hstack([eigenvectors_within(a, *interval) for interval in intervals(count, low, high)])
    # vectors of neighbouring intervals are made orthogonal together
    basis = np.linalg.qr(found)[0]
    values, small = np.linalg.eigh(basis.T @ a @ basis)
    vectors = (basis @ small)[:, ::-1][:, :k]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(k)])
    return values[::-1][:k], vectors * signs


@dataclass
class Whitening:
    """What whitens a vector x of whole numbers: subtract sums / n, project on the columns of `axes`."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def __post_init__(self):
        self.near = np.array([round(s / self.n) for s in self.sums], np.int64)  # a whole number near each mean
        self.rest = [s - self.n * int(m) for s, m in zip(self.sums, self.near, strict=True)]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n, without losing digits where the mean is large."""
        return (x - self.near).astype(float) - np.array([r / self.n for r in self.rest])

    def deviations(self, x: np.ndarray) -> list[int]:
        """The sum of (n * x - sums)^2 over the dimensions, exactly."""
        away, rest = x - self.near, np.array(self.rest, object)
        largest = int(np.abs(away).max(initial=0)) * len(rest) * max(int(np.abs(away).max(initial=0)), *map(abs, self.rest), 1)
        away, rest = (away, rest.astype(np.int64)) if largest < 2**62 else (away.astype(object), rest)
        fixed = sum(r * r for r in self.rest)
        return [self.n**2 * int(a) - 2 * self.n * int(b) + fixed for a, b in zip((away * away).sum(1), (away * rest).sum(1), strict=True)]


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Adds `x`, whole numbers of 1 / SCALE plus OFFSET, and leaves out vectors that take no part."""
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / SCALE))
    whole = F.transform(F.when(usable, values), lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    return vectors.withColumn("x", whole).where(F.size("x") > 0)


def matrix_sum(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all x of z z', where z is of(x); each task sums up its own first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                z = of(as_matrix(batch.column(0)))
                total = total + z.T @ z
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), as_lists(total)], ["row", "sums"])

    parts = vectors.select("x").mapInArrow(products, "row int, sums array<double>")
    rows = parts.groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r["row"])])


def exact_sums(vectors: DataFrame) -> list[int]:
    """The sum of each dimension of all x."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = as_matrix(batch.column(0))
                high, low = (x >> 32).sum(0).astype(object), (x & 0xFFFFFFFF).sum(0).astype(object)  # neither overflows
                total = (high << 32) + low + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.decimal128(38, 0))], ["row", "total"])

    parts = vectors.select("x").mapInArrow(add, "row int, total decimal(38,0)")
    return [int(r.total) for r in parts.groupBy("row").agg(F.sum("total").alias("total")).orderBy("row").collect()]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct `x` of whole_vectors once; None without vectors.

    Vectors of the most frequent length count, of the longest if there is a tie.
    """
    distinct = stored(vectors.select("x").distinct())
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    distinct = distinct.where(F.size("x") == sizes["size"])
    model = Whitening(sizes["count"], exact_sums(distinct), np.empty((sizes["size"], 0)), [])
    covariance = matrix_sum(distinct, model.centred) / model.n
    values, axes = leading_eigenvectors(covariance, components)
    model.axes, model.explained = axes / np.sqrt(values), (values / np.trace(covariance)).tolist() if len(values) else []
    if model.explained:
        whitened = matrix_sum(distinct, lambda x: model.centred(x) @ model.axes) / model.n
        model.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return model


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """key, deviation and whitened of every row, and what whitens it.

    `whitened` has at most `components` numbers, fewer if the vectors vary in fewer
    directions, and none if they are all alike. `deviation` tells how far the vector is from
    the mean (see Whitening.deviations); null beyond 38 digits. Vectors that are null, empty
    or hold null or non-finite components, or such as don't fit into 64 bits, take no part,
    and neither do those of another length than most. Repeated rows are whitened one by one.
    """
    rows = whole_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector").select("key", "x")
    model = fit_whitening(rows, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = as_matrix(batch.column(1))
                away = [d if d < 10**38 else None for d in model.deviations(x)]
                arrays = [batch.column(0), pa.array(away, pa.decimal128(38, 0)), as_lists(model.centred(x) @ model.axes)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    same = rows.where(F.size("x") == (len(model.sums) if model else 0))
    return same.mapInArrow(apply, f"key {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("key", key), model


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """A row for every embedding and component, with the quality of the fit."""
    rows, model = whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
    explained = F.array(*map(F.lit, model.explained if model else [])).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
