"""Listing volume over time: daily, weekly pattern, monthly, per board,
remote share and skill demand by month.

Every report aggregates to one row per day or month (or per month and
board / skill) before any window runs, so windows only ever see small,
already-reduced tables; shares of a month join the month totals back
instead of running a window per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.functions.text import listing_day, quoted_items, without_via_prefix
from hirelens.operators.calendar import change_from_previous, filled_daily_counts, month_range
from hirelens.operators.labels import with_rule_labels
from hirelens.operators.ranking import with_group_total
from hirelens.plans import duckdb_sql as q
from hirelens.plans.reports import PERIOD_END, PERIOD_START


def _dated(jobs: DataFrame, *extra) -> DataFrame:
    return jobs.where(F.col("date").isNotNull()).select(listing_day("date").alias("_day"), *extra)


def monthly_postings_all(jobs: DataFrame) -> DataFrame:
    """Listings per calendar month over the whole period, empty months
    included (0), with the change from the previous calendar month carried
    across year ends (NULL for the first month or after a 0)."""
    counts = (
        _dated(jobs)
        .groupBy(F.trunc("_day", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    months = month_range(counts, "month_start")
    filled = months.join(counts, "month_start", "left").select(
        "month_start", F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count")
    )
    return change_from_previous(filled, "month_start", "job_count", "month_over_month")


def daily_postings(jobs: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Listings per day for every day of the period, 0 when none."""
    return filled_daily_counts(_dated(jobs), "_day", start, end, "post_date", "job_count")


def weekday_postings(jobs: DataFrame) -> DataFrame:
    """Listings per day of the week and their share of all dated listings."""
    counts = _dated(jobs).groupBy(F.date_format("_day", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("job_count")
    )
    total = F.sum("job_count").over(Window.partitionBy())
    return counts.select("weekday", "job_count", percent(F.col("job_count"), total).alias("share_perc"))


def platform_monthly_postings(jobs: DataFrame) -> DataFrame:
    """Listings per board and month, with the board's share of the month."""
    counts = (
        _dated(jobs, without_via_prefix("via").alias("platform"))
        .groupBy("platform", F.trunc("_day", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    return with_group_total(counts, "month_start", "job_count", "_month_total").select(
        "platform", "month_start", "job_count", percent(F.col("job_count"), F.col("_month_total")).alias("share_perc")
    )


def remote_share_by_month(jobs: DataFrame) -> DataFrame:
    """Per month: listings, those offering work from home ('True'), share."""
    counts = (
        _dated(jobs, F.col("work_from_home"))
        .groupBy(F.trunc("_day", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("work_from_home") == F.lit("True")).alias("remote_postings"),
        )
    )
    return counts.withColumn("remote_perc", percent(F.col("remote_postings"), F.col("postings")))


def skills_by_month(jobs: DataFrame) -> DataFrame:
    """Per month and skill: listings asking for it and their share of the
    month's dated listings.

    One pass: each row contributes its distinct skills plus one NULL marker,
    so the marker's count is the month's total; the marker rows (one per
    month) are joined back on the month.
    """
    skills = F.coalesce(F.array_distinct(quoted_items("description_tokens")), F.array())
    marked = F.concat(F.array(F.lit(None).cast("string")), skills)
    counts = (
        _dated(jobs, F.explode(marked).alias("skill"))
        .groupBy(F.trunc("_day", "month").alias("month_start"), "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    totals = counts.where(F.col("skill").isNull()).select("month_start", F.col("postings").alias("_month_total"))
    return counts.where(F.col("skill").isNotNull()).join(totals, "month_start").select(
        "month_start", "skill", "postings", percent(F.col("postings"), F.col("_month_total")).alias("share_perc")
    )


def title_class_monthly(jobs: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Per title class (case-blind whole-word title rules, unmatched titles
    in title case) and month: dated listings and their share of the month.

    Listings are counted per distinct (title, month) first, so the rule
    chain runs once per such pair, not per listing; the month totals come
    from the same counts.
    """
    per_title = (
        _dated(jobs, F.col("title"))
        .groupBy("title", F.trunc("_day", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = (
        with_rule_labels(per_title, "title", title_rules, "title_class", case_blind=True)
        .groupBy("title_class", "month_start")
        .agg(F.sum("_n").cast("bigint").alias("postings"))
    )
    return with_group_total(counts, "month_start", "postings", "_month_total").select(
        "title_class", "month_start", "postings", percent(F.col("postings"), F.col("_month_total")).alias("share_perc")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DATED = f"dated AS (SELECT *, {q.day()} AS d FROM cleaned WHERE date IS NOT NULL)"

MONTHLY_POSTINGS_ALL_SQL = f"""WITH {q.CLEANED}, {_DATED},
m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS job_count FROM dated GROUP BY 1),
r AS (SELECT CAST(x AS DATE) AS month_start FROM range((SELECT min(month_start) FROM m),
        (SELECT max(month_start) FROM m) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(x)),
f AS (SELECT r.month_start, coalesce(m.job_count, 0)::BIGINT AS job_count FROM r LEFT JOIN m USING (month_start)),
w AS (SELECT *, lag(job_count) OVER (ORDER BY month_start) AS prev FROM f)
SELECT month_start, job_count, {q.pct('job_count - prev', 'prev')} AS month_over_month FROM w"""

DAILY_POSTINGS_SQL = f"""WITH {q.CLEANED}, {_DATED},
days AS (SELECT CAST(x AS DATE) AS post_date
         FROM range(DATE '{PERIOD_START}', DATE '{PERIOD_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
c AS (SELECT d, count(*) AS n FROM dated GROUP BY d)
SELECT post_date, coalesce(n, 0)::BIGINT AS job_count FROM days LEFT JOIN c ON c.d = days.post_date"""

WEEKDAY_POSTINGS_SQL = f"""WITH {q.CLEANED}, {_DATED},
c AS (SELECT dayname(d) AS weekday, count(*) AS job_count FROM dated GROUP BY 1)
SELECT weekday, job_count, {q.pct('job_count', '(SELECT count(*) FROM dated)')} AS share_perc FROM c"""

PLATFORM_MONTHLY_POSTINGS_SQL = f"""WITH {q.CLEANED}, {_DATED},
c AS (SELECT {q.via_prefix_removed()} AS platform, CAST(date_trunc('month', d) AS DATE) AS month_start,
             count(*) AS job_count FROM dated GROUP BY 1, 2),
t AS (SELECT *, sum(job_count) OVER (PARTITION BY month_start) AS total FROM c)
SELECT platform, month_start, job_count, {q.pct('job_count', 'total')} AS share_perc FROM t"""

REMOTE_SHARE_BY_MONTH_SQL = f"""WITH {q.CLEANED}, {_DATED},
c AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS postings,
             count(*) FILTER (WHERE work_from_home = 'True') AS remote_postings FROM dated GROUP BY 1)
SELECT month_start, postings, remote_postings, {q.pct('remote_postings', 'postings')} AS remote_perc FROM c"""

SKILLS_BY_MONTH_SQL = f"""WITH {q.CLEANED}, {_DATED},
totals AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS total FROM dated GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start,
             unnest(list_distinct({q.quoted('description_tokens')})) AS skill FROM dated),
c AS (SELECT month_start, skill, count(*) AS postings FROM s GROUP BY 1, 2)
SELECT c.month_start, skill, postings, {q.pct('postings', 'total')} AS share_perc
FROM c JOIN totals USING (month_start)"""

TITLE_CLASS_MONTHLY_SQL = f"""WITH {q.CLEANED}, {_DATED},
t AS (SELECT title, CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS n FROM dated GROUP BY 1, 2),
titles AS (SELECT DISTINCT title FROM t),
hits AS (SELECT x.title, min(r.rule_order) AS first_order FROM titles x JOIN title_rules r
         ON (r.match_kind = 'contains' AND {q.whole_word_match('lower(x.title)', 'r.pattern')})
            OR (r.match_kind = 'equals' AND lower(x.title) = r.pattern)
         GROUP BY x.title),
labels AS (SELECT rule_order, min(label) AS label FROM title_rules GROUP BY rule_order),
c AS (SELECT coalesce(l.label, {q.title_case('t.title')}) AS title_class, t.month_start, sum(t.n)::BIGINT AS postings
      FROM t LEFT JOIN hits h ON t.title = h.title LEFT JOIN labels l ON h.first_order = l.rule_order
      GROUP BY 1, 2),
m AS (SELECT *, sum(postings) OVER (PARTITION BY month_start) AS total FROM c)
SELECT title_class, month_start, postings, {q.pct('postings', 'total')} AS share_perc FROM m"""
