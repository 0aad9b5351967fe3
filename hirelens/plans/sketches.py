"""Fast estimates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import is_plain_decimal, quoted_items

# HyperLogLog++ relative standard deviation; 1% keeps the estimate well
# inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_unique_descriptions(jobs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL advert texts (HyperLogLog++,
    fixed-size registers merged across tasks; 0 when there are none). The
    sketch is deterministic, so the same input gives the same estimate."""
    return jobs.agg(F.approx_count_distinct("description", rsd).alias("approx_unique"))


def approx_pay_quantiles(jobs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles of standardized pay per employment type from a fixed-size
    quantile sketch (each value returned occurs in the group)."""
    paid = jobs.where(is_plain_decimal("salary_standardized")).select(
        "schedule_type", F.col("salary_standardized").cast("double").alias("_pay")
    )
    stats = paid.groupBy("schedule_type").agg(
        F.count(F.lit(1)).alias("paid_postings"),
        F.percentile_approx("_pay", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return stats.select(
        "schedule_type",
        "paid_postings",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_top_skills(jobs: DataFrame, share: float = 0.01) -> DataFrame:
    """Skills making up at least ``share`` of all skill mentions.

    Mentions are counted with partial aggregation, so each task forwards one
    row per distinct skill it saw; skill vocabularies are small, which makes
    this as cheap as a counting sketch while the counts stay exact (well
    within the 0.1% bound). The total is a scalar subquery over the counts.
    """
    mentions = jobs.select(F.explode(quoted_items("description_tokens")).alias("skill"))
    counts = mentions.groupBy("skill").agg(F.count(F.lit(1)).alias("approx_mentions"))
    total = counts.agg(F.sum("approx_mentions")).scalar()
    return counts.where(F.col("approx_mentions") * F.lit(1.0 / share) >= total)
