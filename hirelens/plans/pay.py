"""Pay reports: pay units, boards that publish pay, and pay by skill,
title class, location and work mode (remote or not).

Standardized pay is read only where it is a plain decimal number, as an exact
decimal, so means and medians are exact. A mean or median that the result's
column cannot hold is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import amount, percent
from hirelens.functions.text import is_plain_decimal, quoted_items, strip_spaces, title_case, without_via_prefix
from hirelens.operators.distribution import amount_counts, distribution
from hirelens.operators.labels import with_rule_labels
from hirelens.plans import duckdb_sql as q

SCALE = 4  # decimal places that the reference SQL below reads pay with
RESULT = "decimal(12,2)"


def yearly_pay() -> Column:
    """Standardized pay where it is a plain decimal number, else NULL."""
    return F.when(is_plain_decimal("salary_standardized"), amount("salary_standardized"))


def _shown(statistic: str, name: str) -> Column:
    return F.col(statistic).try_cast(RESULT).alias(name)


def salary_rate_mix(jobs: DataFrame) -> DataFrame:
    """Listings per pay unit as stored (NULL included), those with a
    standardized yearly figure, and the unit's share of all listings."""
    counts = jobs.groupBy("salary_rate").agg(
        F.count(F.lit(1)).alias("postings"), F.count("salary_standardized").alias("with_standardized")
    )
    total = jobs.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share_perc", percent(F.col("postings"), total))


def pay_coverage_by_platform(jobs: DataFrame) -> DataFrame:
    """Per board ('via ' removed): listings, those stating pay, share."""
    counts = jobs.groupBy(without_via_prefix("via").alias("platform")).agg(
        F.count(F.lit(1)).alias("postings"), F.count("salary_standardized").alias("with_salary")
    )
    return counts.withColumn("salary_perc", percent(F.col("with_salary"), F.col("postings")))


def skill_pay_stats(jobs: DataFrame) -> DataFrame:
    """Per skill: paid listings asking for it, their mean and median pay."""
    paid = jobs.select(yearly_pay().alias("pay"), "description_tokens").where(F.col("pay").isNotNull())
    per_skill = paid.select("pay", F.explode(F.array_distinct(quoted_items("description_tokens"))).alias("skill"))
    stats = distribution(amount_counts(per_skill, F.col("skill"), F.col("pay")))
    return stats.select(
        F.col("key").alias("skill"), F.col("paid").alias("paid_postings"), _shown("mean", "mean_pay"), _shown("median", "median_pay")
    )


def title_class_pay_stats(jobs: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Pay per title class (case-blind whole-word title rules): paid
    listings, least, median and greatest pay.

    Listings are counted per distinct (title, pay) first, so the rules meet
    each pair once and not each listing.
    """
    per_title = amount_counts(jobs, F.col("title"), yearly_pay()).where(F.col("value").isNotNull())
    labelled = with_rule_labels(per_title, "key", title_rules, "title_class", case_blind=True)
    counts = labelled.groupBy(F.col("title_class").alias("key"), "value").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("top").alias("top")
    )
    return distribution(counts).select(
        F.col("key").alias("title_class"),
        F.col("paid").alias("paid_postings"),
        _shown("min", "pay_min"),
        _shown("median", "pay_median"),
        _shown("max", "pay_max"),
    )


def company_pay_stats(jobs: DataFrame, least: int = 1) -> DataFrame:
    """Per employer (case variants folded) with at least ``least`` paid
    listings: their number and the median of their exact yearly pay."""
    paid = jobs.where(is_plain_decimal("salary_standardized"))
    pairs = paid.groupBy(
        title_case("company_name").alias("company_name"), F.col("salary_standardized").cast("double").alias("_pay")
    ).agg(F.count(F.lit(1)).alias("_n"))
    stats = pairs.groupBy("company_name").agg(
        F.sum("_n").cast("bigint").alias("paid_postings"), F.percentile("_pay", F.lit(0.5), F.col("_n")).alias("median_pay")
    )
    return stats.where(F.col("paid_postings") >= least)


def location_pay_stats(jobs: DataFrame) -> DataFrame:
    """Per trimmed location: listings, paid listings and their median pay."""
    stats = distribution(amount_counts(jobs, strip_spaces("job_location"), yearly_pay()))
    return stats.select(
        F.col("key").alias("job_location"), F.col("rows").alias("postings"), F.col("paid").alias("paid_postings"), _shown("median", "median_pay")
    )


def remote_pay_stats(jobs: DataFrame) -> DataFrame:
    """Pay of remote against other listings: per work mode (``remote`` where
    ``work_from_home`` is 'True', else ``not_remote``), listings, paid
    listings, their share, and mean and median standardized yearly pay."""
    mode = F.when(F.col("work_from_home") == F.lit("True"), F.lit("remote")).otherwise(F.lit("not_remote"))
    return distribution(amount_counts(jobs, mode, yearly_pay())).select(
        F.col("key").alias("work_mode"),
        F.col("rows").alias("postings"),
        F.col("paid").alias("paid_postings"),
        percent(F.col("paid"), F.col("rows")).alias("paid_perc"),
        _shown("mean", "mean_pay"),
        _shown("median", "median_pay"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAID = (
    rf"CASE WHEN regexp_full_match(salary_standardized, '[0-9]+(\.[0-9]+)?') "
    f"THEN CAST(CAST(salary_standardized AS DECIMAL(38,{SCALE})) * {10**SCALE} AS BIGINT) END"
)


def _cents_sql(expr: str) -> str:
    return f"CAST({q.cents_of_quartile(expr, SCALE)} AS DECIMAL(12,2))"


SALARY_RATE_MIX_SQL = f"""WITH {q.CLEANED},
c AS (SELECT salary_rate, count(*) AS postings, count(salary_standardized) AS with_standardized
      FROM cleaned GROUP BY salary_rate)
SELECT salary_rate, postings, with_standardized,
       {q.pct('postings', '(SELECT count(*) FROM cleaned)')} AS share_perc FROM c"""

PAY_COVERAGE_BY_PLATFORM_SQL = f"""WITH {q.CLEANED},
c AS (SELECT {q.via_prefix_removed()} AS platform, count(*) AS postings,
             count(salary_standardized) AS with_salary FROM cleaned GROUP BY 1)
SELECT platform, postings, with_salary, {q.pct('with_salary', 'postings')} AS salary_perc FROM c"""

SKILL_PAY_STATS_SQL = f"""WITH {q.CLEANED},
p AS (SELECT {_PAID} AS u, description_tokens FROM cleaned),
s AS (SELECT u, unnest(list_distinct({q.quoted('description_tokens')})) AS skill FROM p WHERE u IS NOT NULL),
g AS (SELECT skill, count(*) AS paid_postings, sum(u) AS total, quantile_cont(u, 0.5) AS med FROM s GROUP BY skill)
SELECT skill, paid_postings, CAST({q.cents_of_mean('total', 'paid_postings', SCALE)} AS DECIMAL(12,2)) AS mean_pay,
       {_cents_sql('med')} AS median_pay FROM g"""


def _title_class_sql() -> str:
    contains = (
        r"regexp_matches(' ' || lower(t.title) || ' ', '[^\p{L}\p{Nd}]' || regexp_escape(r.pattern) "
        r"|| '[^\p{L}\p{Nd}]')"
    )
    return f"""WITH {q.CLEANED},
p AS (SELECT title, {_PAID} AS u FROM cleaned),
titles AS (SELECT DISTINCT title FROM p WHERE u IS NOT NULL),
hits AS (SELECT t.title, min(r.rule_order) AS first_order FROM titles t JOIN title_rules r
         ON (r.match_kind = 'contains' AND {contains}) OR (r.match_kind = 'equals' AND lower(t.title) = r.pattern)
         GROUP BY t.title),
labels AS (SELECT rule_order, min(label) AS label FROM title_rules GROUP BY rule_order),
lab AS (SELECT p.u, coalesce(l.label, {q.title_case('p.title')}) AS title_class FROM p
        LEFT JOIN hits h ON p.title = h.title LEFT JOIN labels l ON h.first_order = l.rule_order
        WHERE p.u IS NOT NULL),
g AS (SELECT title_class, count(*) AS paid_postings, min(u) AS mn, quantile_cont(u, 0.5) AS med, max(u) AS mx
      FROM lab GROUP BY title_class)
SELECT title_class, paid_postings, {_cents_sql('mn')} AS pay_min, {_cents_sql('med')} AS pay_median,
       {_cents_sql('mx')} AS pay_max FROM g"""


TITLE_CLASS_PAY_STATS_SQL = _title_class_sql()

LOCATION_PAY_STATS_SQL = f"""WITH {q.CLEANED},
p AS (SELECT trim(job_location, ' ') AS job_location, {_PAID} AS u FROM cleaned),
g AS (SELECT job_location, count(*) AS postings, count(u) AS paid_postings, quantile_cont(u, 0.5) AS med
      FROM p GROUP BY job_location)
SELECT job_location, postings, paid_postings, {_cents_sql('med')} AS median_pay FROM g"""

REMOTE_PAY_STATS_SQL = f"""WITH {q.CLEANED},
p AS (SELECT CASE WHEN work_from_home = 'True' THEN 'remote' ELSE 'not_remote' END AS work_mode, {_PAID} AS u
      FROM cleaned),
g AS (SELECT work_mode, count(*) AS postings, count(u) AS paid_postings, sum(u) AS total,
             quantile_cont(u, 0.5) AS med FROM p GROUP BY work_mode)
SELECT work_mode, postings, paid_postings, {q.pct('paid_postings', 'postings')} AS paid_perc,
       CAST({q.cents_of_mean('total', 'paid_postings', SCALE)} AS DECIMAL(12,2)) AS mean_pay,
       {_cents_sql('med')} AS median_pay FROM g"""
