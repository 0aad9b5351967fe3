"""Calendars, gaps, daily and monthly series, period-over-period change.

Counts are aggregated per day or month first (map-side partial counts),
so the windows and the calendar join only ever see one row per day or per
month, however many listings there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    first, last = _as_date(start), _as_date(end)
    if first > last:
        raise ValueError(f"calendar start {first} is after its end {last}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def daily_counts(df: DataFrame, day: str, name: str = "job_count") -> DataFrame:
    """Rows per non-NULL day."""
    return df.where(F.col(day).isNotNull()).groupBy(day).agg(F.count(F.lit(1)).alias(name))


def missing_days(df: DataFrame, day: str, start, end, name: str = "post_date") -> DataFrame:
    """Days of the inclusive range on which ``df`` has no row."""
    spark = df.sparkSession
    days = calendar(spark, start, end, name)
    seen = df.select(F.col(day).alias(name)).where(F.col(name).isNotNull()).distinct()
    return days.join(seen, on=name, how="left_anti")


def filled_daily_counts(df: DataFrame, day: str, start, end, name: str = "post_date", count_name: str = "job_count") -> DataFrame:
    """Rows per day for every day of the range, 0 where there are none."""
    spark = df.sparkSession
    days = calendar(spark, start, end, name)
    counts = daily_counts(df, day, count_name).withColumnRenamed(day, name)
    return days.join(counts, on=name, how="left").select(
        name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def change_from_previous(df: DataFrame, order_by: str, value: str, name: str) -> DataFrame:
    """Percentage change of ``value`` from the previous row in ``order_by``
    order, rounded to two places; NULL on the first row or after a 0.

    Meant for one row per period (months, days): the window has no
    partition, so it must only see already-aggregated rows.
    """
    previous = F.lag(value).over(Window.orderBy(order_by))
    return df.withColumn(name, percent(F.col(value) - previous, previous))


def month_range(df: DataFrame, month: str, name: str = "month_start") -> DataFrame:
    """Every month from the earliest to the latest non-NULL ``month``."""
    bounds = df.where(F.col(month).isNotNull()).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(name)
    )
