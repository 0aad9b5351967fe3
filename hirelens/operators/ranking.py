"""Top values and ranks.

Top-k is a sort with a limit, which Spark runs as a per-task top-k and a
merge of those (TakeOrderedAndProject): no full sort and no single task
holding every group. Ranks with ties are computed over the distinct counts,
not over the groups, so the one window that has to see everything sees at
most sqrt(2 * rows) values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_top(
    df: DataFrame, by: str, tie_keys: Sequence[str], n: int | None, descending: bool = True
) -> DataFrame:
    """Rows ordered by ``by`` (highest first), ties broken by ``tie_keys``
    ascending with NULL last, cut to ``n`` rows when ``n`` is given."""
    primary = F.col(by).desc() if descending else F.col(by).asc()
    ordered = df.orderBy(primary, *[F.col(k).asc_nulls_last() for k in tie_keys])
    return ordered.limit(n) if n is not None else ordered


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str, counted: str | None = None) -> DataFrame:
    """Rows (or non-NULL values of ``counted``) per group."""
    measure = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    return df.groupBy(*keys).agg(measure.alias(name))


def top_counts(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    n: int | None,
    counted: str | None = None,
) -> DataFrame:
    """The ``n`` largest groups by row count (or non-NULL count of
    ``counted``), ties by the keys ascending with NULL last."""
    return ordered_top(count_by(df, keys, name, counted), name, keys, n)


def rank_by_value(df: DataFrame, value: str, rank_name: str, dense: bool = False) -> DataFrame:
    """Attach the rank of ``value`` (highest first) to every row.

    ``dense=False`` gives 1, 1, 3 on a tie; ``dense=True`` gives 1, 1, 2.
    The rank of a value only depends on how many rows hold larger values,
    so it is computed on the histogram of values and joined back; the
    histogram has one row per distinct value and adaptive execution
    broadcasts it when it is small.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_holders"))
    order = Window.orderBy(F.col(value).desc())
    if dense:
        rank = F.row_number().over(order)
    else:
        before = F.sum("_holders").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rank = F.coalesce(before, F.lit(0)) + 1
    ranks = hist.select(value, rank.cast("int").alias(rank_name))
    return df.join(ranks, on=value, how="inner")


def with_group_total(df: DataFrame, group: str, value: str, total_name: str) -> DataFrame:
    """Attach to every row the sum of ``value`` over its ``group``.

    The totals are a second aggregation of ``df`` (one row per group) joined
    back on the group, rather than a window partitioned by the group: a
    window would sort all of a group's rows in one task, and a month can hold
    millions of (employer, month) rows. The totals table has one row per
    group, so adaptive execution broadcasts it once its measured size is
    small enough, and shuffles it otherwise. A NULL group gets its own total.
    """
    totals = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total_name))
    return df.join(totals, df[group].eqNullSafe(totals["_group"])).drop("_group")
