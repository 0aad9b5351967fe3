"""Exact top-k search by inner product over integer vectors.

Queries meet all rows in tiles of bounded size. Inside a tile, segment means and
deviations bound every distance from below, with few long segments first and more,
shorter ones for what is left; only pairs that could still enter a query's top k get
their exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
#: Sums of whole numbers below this are exact in doubles.
EXACT = 2.0**53
LARGEST_SCORE = 2**63 - 1
SEGMENTS = (4, 16)
TILE_ROWS, TILE_QUERIES = 8192, 2048
PAIRS_AT_ONCE = 1 << 18


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length.

    For two rows a and b of such statistics, |x|^2 + |y|^2 - 2 a.b is a lower bound of
    the squared distance of x and y, so a.b is an upper bound of their inner product.
    """
    parts = np.array_split(x.astype(np.float64), min(segments, x.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(1) for p in parts], 1) * root, np.stack([p.std(1) for p in parts], 1) * root])


def lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x**2).sum(1))


def exact_scores(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (q[i], r[i]) of vectors of whole numbers; those beyond EXACT as the nearest double."""
    out = np.empty(len(q))
    for k in range(0, len(q), PAIRS_AT_ONCE):
        part = slice(k, k + PAIRS_AT_ONCE)
        out[part] = np.einsum("ij,ij->i", queries[q[part]], rows[r[part]])
    for i in np.flatnonzero(lengths(queries)[q] * lengths(rows)[r] >= EXACT):
        out[i] = whole_score(queries[q[i]], rows[r[i]])
    return out


def whole_score(x: np.ndarray, y: np.ndarray) -> int:
    return sum(int(a) * int(b) for a, b in zip(x.tolist(), y.tolist(), strict=True))


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """(query number, row id, score) of each query's k best rows with another id than its own."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    own = query_ids[:, None] == row_ids[None]
    # room for rounding, by the size of both vectors
    query_slack, row_slack = 1e-9 * lengths(queries), lengths(rows)
    bounds = segment_statistics(queries, SEGMENTS[0]) @ segment_statistics(rows, SEGMENTS[0]).T
    bounds += query_slack[:, None] * row_slack + 1e-6
    bounds[own] = -np.inf
    # the exact scores of the rows with the best bounds give each query a score to beat
    first = np.argpartition(-bounds, min(k, len(rows)) - 1, axis=1)[:, :k]
    q = np.repeat(np.arange(len(queries)), first.shape[1])
    scores = exact_scores(queries, rows, q, first.ravel()).reshape(first.shape)
    scores[np.take_along_axis(own, first, 1)] = -np.inf
    least = scores.min(1) if first.shape[1] == k else np.full(len(queries), -np.inf)
    q, r = np.nonzero((bounds >= least[:, None]) & ~own)
    for segments in SEGMENTS[1:]:
        a, b, kept = segment_statistics(queries, segments), segment_statistics(rows, segments), []
        for at in range(0, len(q), PAIRS_AT_ONCE):
            i, j = q[at : at + PAIRS_AT_ONCE], r[at : at + PAIRS_AT_ONCE]
            kept.append(np.einsum("ij,ij->i", a[i], b[j]) + query_slack[i] * row_slack[j] + 1e-6 >= least[i])
        alive = np.concatenate([np.empty(0, bool), *kept])
        q, r = q[alive], r[alive]
    scores = exact_scores(queries, rows, q, r)
    whole = scores.tolist()
    for i in np.flatnonzero(np.abs(scores) >= EXACT):
        whole[i] = whole_score(queries[q[i]], rows[r[i]])
    if len(whole) and np.abs(scores).max() >= EXACT:
        order = np.array(sorted(range(len(q)), key=lambda i: (q[i], -whole[i], r[i])))
    else:
        order = np.lexsort((r, -scores, q))
    q, r = q[order], r[order]
    best = np.flatnonzero(np.arange(len(q)) - np.searchsorted(q, q) < k)
    return q[best], row_ids[r[best]], [int(whole[i]) for i in order[best]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k rows of `vectors` that score highest for each of `queries`.

    A component x counts as floor(256 * x); the score is the exact inner product. One that
    is too large for a long is given as the largest long of its sign, and ranks among others
    like it by its double value. Ties go to the smaller id. Rows with a query's own id are no
    candidates for it; repeated queries are merged. Vectors that are null, empty or
    hold null or non-finite components take no part, and vectors of different lengths
    don't meet. A query without candidates has no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        # the whole part of a double, as a double: floor() gives a long, which large ones don't fit
        whole = F.transform(values, lambda x: F.when(F.abs(x) < EXACT / SCALE, F.floor(x * SCALE).cast("double")).otherwise(x * SCALE))
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).alias("id"), whole.alias("x"))

    rows, asked = usable(vectors), usable(queries).distinct()
    row_tiles = max(1, -(-vectors.count() // TILE_ROWS))
    query_tiles = max(1, -(-queries.count() // TILE_QUERIES))
    tiled = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
    )
    left = tiled(asked, "q", query_tiles, "r", row_tiles).withColumn("size", F.size("x"))
    right = tiled(rows, "r", row_tiles, "q", query_tiles).withColumn("size", F.size("x"))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(asked) and len(rows):
            (a, x), (b, y) = (
                (t["id"].to_numpy(), t["x"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (asked, rows)
            )
            q, ids, scores = best_pairs(x, a, y, b, k)
            found = [a[q], ids, scores]
        near = [max(-LARGEST_SCORE, min(LARGEST_SCORE, x)) for x in found[2]]
        columns = [pa.array(x, pa.int64()) for x in (*found[:2], near)] + [pa.array(map(float, found[2]), pa.float64())]
        return pa.table(columns, ["query_id", "vec_id", "score", "size"])

    keys = ["q", "r", "size"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score long, size double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("size"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every embedding whose id is divisible by 50, among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
