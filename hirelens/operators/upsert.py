"""Keeping the newest version of every keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest in ``order``.

    Ties on ``order`` fall to the remaining columns, so the pick never
    depends on arrival or partitioning. NULL sorts lowest, so a row with a
    NULL ordering value loses to any row that has one.

    Written as ``max`` over a struct, which Spark aggregates partially
    before the shuffle: each task forwards at most one version per key, and
    a key with many versions does not pile up in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    newest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(ranked).alias("_v"))
    )
    return newest.select(key, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)
