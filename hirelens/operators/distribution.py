"""Grouped distributions of exact decimal amounts.

Rows are first counted per group and distinct amount, with partial counts in every
task, so a group holding a third of all rows comes down to one row per distinct
amount. Places in the sorted amounts then follow from running counts, and everything
stays decimal until it is rounded to cents at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import amount, cents, mean_cents


def amount_counts(df: DataFrame, key: Column, value: Column, top: Column | None = None) -> DataFrame:
    """Per ``key`` and distinct ``value`` (NULL included): its rows ``n``, their sum
    ``total``, and the greatest ``top`` (by default the value itself)."""
    rows = df.select(key.alias("key"), value.alias("value"), (value if top is None else top).alias("top"))
    return rows.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.max("top").alias("top")
    )


def distribution(counts: DataFrame) -> DataFrame:
    """Per ``key`` of :func:`amount_counts`: all ``rows``, the ``paid`` ones that have a
    value, and min, mean, p25, median, p75, mode and max in cents.

    Quartiles interpolate between ranked values; the mode is the smallest of the most
    frequent values. A group without values has NULL statistics. Where ``top`` is text,
    the maximum is the amount that this text states.
    """
    group = Window.partitionBy("key")
    valued = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))
    placed = counts.select(
        "*",
        valued.alias("valued"),
        F.sum(valued).over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum(valued).over(group).alias("all"),
    )

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("upto") > place, F.col("value")))

    def quartile(k: int) -> Column:
        quarters = (F.col("all") - 1) * k
        low, high = at(F.floor(quarters / 4)), at(F.ceil(quarters / 4))
        return cents(low + (high - low) * F.max(quarters % 4).cast("decimal(1,0)") / 4)

    most_frequent = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "value")))
    top = F.max("top")
    return placed.groupBy("key").agg(
        F.sum("n").alias("rows"),
        F.sum("valued").alias("paid"),
        cents(F.min("value")).alias("min"),
        mean_cents(F.sum("total"), F.sum("valued")).alias("mean"),
        quartile(1).alias("p25"),
        quartile(2).alias("median"),
        quartile(3).alias("p75"),
        cents(most_frequent["value"]).alias("mode"),
        cents(amount(top) if dict(counts.dtypes)["top"] == "string" else top).alias("max"),
    )
