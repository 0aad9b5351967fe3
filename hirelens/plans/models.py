"""Learned estimates: pay for listings that state none, and daily listing
volume after the data ends.

Pay is estimated from what the paid listings teach: how stated pay maps to
a yearly figure per pay unit, and typical pay per employment type. (A
regression on hashed title, employer, location, board and skill features
did no better than the mean on held-out listings of the sample data, so it
is not used.) Volume is a Spark ML linear model of trend and weekday.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import is_plain_decimal, listing_day

KEY = "data_job_id"
# The overall median weighs as much as this many paid listings of an employment type.
PRIOR_LISTINGS = 20


def _number(c: str):
    return F.when(is_plain_decimal(c), F.col(c).cast("double"))


def fit_pay_estimator(known: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Learn, from listings with a standardized yearly figure:

    * the factor turning stated pay (``salary_avg``) into a yearly figure,
      per pay unit (``salary_rate``): the median of yearly / stated, which
      a sketch finds within 0.01 % of ranks;
    * the median yearly pay per employment type, with its support;
    * the overall median, as a scalar subquery.

    Each is one grouped aggregation; the two tables have one row per pay
    unit or employment type.
    """
    paid = known.select(
        "salary_rate", "schedule_type", _number("salary_avg").alias("_avg"), _number("salary_standardized").alias("_pay")
    ).where(F.col("_pay").isNotNull())
    factors = (
        paid.where(F.col("_avg") > 0)
        .where(F.col("salary_rate").isNotNull())
        .groupBy("salary_rate")
        .agg(F.percentile_approx(F.col("_pay") / F.col("_avg"), 0.5, 10_000).alias("_factor"))
    )
    medians = paid.groupBy("schedule_type").agg(
        F.percentile("_pay", 0.5).alias("_group_median"), F.count(F.lit(1)).alias("_group_n")
    )
    overall = paid.agg(F.percentile("_pay", 0.5)).scalar()
    return factors, medians, overall


def apply_pay_estimator(rows: DataFrame, fitted: tuple[DataFrame, DataFrame, Column]) -> DataFrame:
    """Estimate yearly pay for ``rows``: stated pay times its unit's factor
    where pay is stated, else a mean of the employment type's median and the
    overall one, in which the type's counts the more the more paid listings
    it has."""
    factors, medians, overall = fitted
    med = medians.withColumnRenamed("schedule_type", "_st")
    joined = rows.join(factors, "salary_rate", "left").join(
        med, rows["schedule_type"].eqNullSafe(med["_st"]), "left"
    )
    stated = _number("salary_avg") * F.col("_factor")
    has_group = F.col("_group_n").isNotNull()
    blended = (F.col("_group_median") * F.col("_group_n") + overall * PRIOR_LISTINGS) / (F.col("_group_n") + PRIOR_LISTINGS)
    estimate = F.coalesce(stated, blended, overall)
    basis = (
        F.when(stated.isNotNull(), F.lit("stated_pay"))
        .when(has_group, F.lit("schedule_median"))
        .otherwise(F.lit("overall_median"))
    )
    return joined.select(
        KEY,
        F.round(estimate, 2).cast("decimal(12,2)").alias("estimated_pay"),
        basis.alias("basis"),
    )


def salary_estimates(jobs: DataFrame) -> DataFrame:
    """Estimated standardized yearly pay for every listing with none,
    learned from the listings that state a plain figure."""
    fitted = fit_pay_estimator(jobs)
    return apply_pay_estimator(jobs.where(F.col("salary_standardized").isNull()), fitted)


# ---------------------------------------------------------------- volume forecast

WEEKDAYS = range(1, 8)


def _volume_features(days: DataFrame, origin: str) -> DataFrame:
    t = F.datediff(F.col("day"), F.col(origin)).cast("double")
    weekday = F.dayofweek("day")
    return days.select(
        "*", t.alias("t"), *[(weekday == k).cast("double").alias(f"wd{k}") for k in WEEKDAYS]
    )


def posting_volume_forecast(jobs: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Listings per day for ``horizon_days`` after the last listing day,
    from a linear trend plus a day-of-week effect fitted to the
    zero-filled daily series (one row per day, so the fit is small)."""
    dated = jobs.where(F.col("date").isNotNull()).select(listing_day("date").alias("day"))
    counts = dated.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("count"))
    bounds = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    series = calendar.join(counts, "day", "left").select("day", "first", F.coalesce("count", F.lit(0.0)).alias("count"))
    assembler = VectorAssembler(inputCols=["t", *[f"wd{k}" for k in WEEKDAYS]], outputCol="features")
    train = assembler.transform(_volume_features(series, "first"))
    model = LinearRegression(featuresCol="features", labelCol="count", regParam=0.0).fit(train)

    future = bounds.select(
        "first",
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("day"),
    )
    predicted = model.transform(assembler.transform(_volume_features(future, "first")))
    return predicted.select(
        F.col("day").alias("forecast_date"),
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("forecast_count"),
    )
