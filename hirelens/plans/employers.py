"""Employers and skills: hiring concentration, benefits per employer, each
employer's top skills, the skills each title class asks for and skills
asked for together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.functions.text import listing_day, quoted_items, title_case
from hirelens.operators.labels import with_rule_labels
from hirelens.operators.ranking import rank_by_value, with_group_total
from hirelens.plans import duckdb_sql as q


def company_posting_share(jobs: DataFrame) -> DataFrame:
    """Each employer (name as stored) with its listings, share of all
    listings and rank (1, 1, 3 on ties).

    The total is a scalar subquery over the per-employer counts and the rank
    comes from the histogram of counts, so no window spans all employers.
    """
    counts = jobs.groupBy("company_name").agg(F.count(F.lit(1)).alias("postings"))
    total = counts.agg(F.sum("postings")).scalar()
    ranked = rank_by_value(counts, "postings", "posting_rank")
    return ranked.select(
        "company_name", "postings", percent(F.col("postings"), total).alias("share_perc"), "posting_rank"
    )


def benefits_by_company(jobs: DataFrame) -> DataFrame:
    """Per employer (title case, so case variants merge): listings and the
    share offering health insurance, dental insurance and paid time off.

    Flags are counted per stored name first; the title case then runs once
    per distinct name and the counts are added up per label.
    """
    tags = quoted_items("extensions")
    flags = {
        "health": "Health insurance",
        "dental": "Dental insurance",
        "pto": "Paid time off",
    }
    per_name = jobs.select("company_name", tags.alias("_tags")).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.array_contains("_tags", F.lit(tag))).alias(f"_{k}") for k, tag in flags.items()],
    )
    per_label = per_name.groupBy(title_case("company_name").alias("company_name")).agg(
        F.sum("_n").cast("bigint").alias("postings"),
        *[F.sum(f"_{k}").cast("bigint").alias(f"_{k}") for k in flags],
    )
    return per_label.select(
        "company_name",
        "postings",
        *[percent(F.col(f"_{k}"), F.col("postings")).alias(f"{k}_perc") for k in flags],
    )


def company_top_skills(jobs: DataFrame, n: int = 3) -> DataFrame:
    """For each employer (name as stored), its ``n`` most asked-for skills
    (listings asking, ties by skill). The window sees one row per
    (employer, skill) after aggregation, and Spark keeps only the top rows
    of each employer as it sorts."""
    skills = F.explode(F.array_distinct(quoted_items("description_tokens")))
    counts = jobs.select("company_name", skills.alias("skill")).groupBy("company_name", "skill").agg(
        F.count(F.lit(1)).alias("postings")
    )
    order = Window.partitionBy("company_name").orderBy(F.col("postings").desc(), F.col("skill").asc())
    ranked = counts.withColumn("skill_rank", F.row_number().over(order))
    return ranked.where(F.col("skill_rank") <= n).select("company_name", "skill_rank", "skill", "postings")


def title_class_top_skills(jobs: DataFrame, title_rules: DataFrame, n: int = 5) -> DataFrame:
    """For each title class (case-blind whole-word title rules, unmatched
    titles in title case), its ``n`` most asked-for skills: listings asking
    (each skill once per listing), their share of the class's listings, and
    the rank (ties by skill).

    Listings are counted per distinct (title, skill) first, each listing
    adding one NULL-skill marker that counts the title's listings; the rule
    chain then runs on those counts, not per listing. The window sees one
    row per (class, skill), and Spark keeps only the top rows of each class.
    """
    skills = F.coalesce(F.array_distinct(quoted_items("description_tokens")), F.array())
    marked = F.concat(F.array(F.lit(None).cast("string")), skills)
    per_title = (
        jobs.select("title", F.explode(marked).alias("skill"))
        .groupBy("title", "skill")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = (
        with_rule_labels(per_title, "title", title_rules, "title_class", case_blind=True)
        .groupBy("title_class", "skill")
        .agg(F.sum("_n").cast("bigint").alias("postings"))
    )
    totals = counts.where(F.col("skill").isNull()).select(
        F.col("title_class").alias("_class"), F.col("postings").alias("_class_total")
    )
    asked = counts.where(F.col("skill").isNotNull())
    joined = asked.join(totals, asked["title_class"].eqNullSafe(totals["_class"])).drop("_class")
    order = Window.partitionBy("title_class").orderBy(F.col("postings").desc(), F.col("skill").asc())
    ranked = joined.withColumn("skill_rank", F.row_number().over(order)).where(F.col("skill_rank") <= n)
    return ranked.select(
        "title_class",
        "skill_rank",
        "skill",
        "postings",
        percent(F.col("postings"), F.col("_class_total")).alias("share_perc"),
    )


def skill_pairs(skills: Column) -> Column:
    """Every unordered pair (a < b) of a row's distinct skills."""
    distinct = F.array_distinct(skills)
    return F.flatten(
        F.transform(
            distinct,
            lambda a: F.transform(F.filter(distinct, lambda b: b > a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))),
        )
    )


def skill_cooccurrence(jobs: DataFrame) -> DataFrame:
    """Listings asking for both skills of every pair seen together.

    Pairs are formed within each row (a listing has a handful of skills),
    never across rows, and counted with partial aggregation."""
    pairs = jobs.select(F.inline(skill_pairs(quoted_items("description_tokens"))))
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("together"))


def company_share_trend(jobs: DataFrame) -> DataFrame:
    """Per employer and month: dated listings and the employer's share of
    the month, to see which employers grow or fade.

    Spellings that differ only in letter case count together: employers are
    grouped on the title-cased name (as the case-folded employer ranking
    does), which is computed once per distinct (name, month) after partial
    counts. NULL names form one group.
    """
    per_name = (
        jobs.where(F.col("date").isNotNull())
        .groupBy("company_name", F.trunc(listing_day("date"), "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = per_name.groupBy(title_case("company_name").alias("company_name"), "month_start").agg(
        F.sum("_n").cast("bigint").alias("postings")
    )
    return with_group_total(counts, "month_start", "postings", "_month_total").select(
        "company_name", "month_start", "postings", percent(F.col("postings"), F.col("_month_total")).alias("share_perc")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

COMPANY_POSTING_SHARE_SQL = f"""WITH {q.CLEANED},
c AS (SELECT company_name, count(*) AS postings FROM cleaned GROUP BY company_name)
SELECT company_name, postings, {q.pct('postings', '(SELECT count(*) FROM cleaned)')} AS share_perc,
       CAST(rank() OVER (ORDER BY postings DESC) AS INTEGER) AS posting_rank FROM c"""

BENEFITS_BY_COMPANY_SQL = f"""WITH {q.CLEANED},
t AS (SELECT {q.title_case('company_name')} AS company_name, {q.quoted('extensions')} AS tags FROM cleaned),
c AS (SELECT company_name, count(*) AS postings,
             count(*) FILTER (WHERE list_contains(tags, 'Health insurance')) AS h,
             count(*) FILTER (WHERE list_contains(tags, 'Dental insurance')) AS d,
             count(*) FILTER (WHERE list_contains(tags, 'Paid time off')) AS p
      FROM t GROUP BY company_name)
SELECT company_name, postings, {q.pct('h', 'postings')} AS health_perc, {q.pct('d', 'postings')} AS dental_perc,
       {q.pct('p', 'postings')} AS pto_perc FROM c"""

COMPANY_TOP_SKILLS_SQL = f"""WITH {q.CLEANED},
s AS (SELECT company_name, unnest(list_distinct({q.quoted('description_tokens')})) AS skill FROM cleaned),
c AS (SELECT company_name, skill, count(*) AS postings FROM s GROUP BY company_name, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY postings DESC, skill) AS rk FROM c)
SELECT company_name, CAST(rk AS INTEGER) AS skill_rank, skill, postings FROM r WHERE rk <= 3"""

SKILL_COOCCURRENCE_SQL = f"""WITH {q.CLEANED},
r AS (SELECT row_number() OVER () AS rid, list_distinct({q.quoted('description_tokens')}) AS skills FROM cleaned),
s AS (SELECT rid, unnest(skills) AS skill FROM r)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together
FROM s a JOIN s b ON a.rid = b.rid AND a.skill < b.skill GROUP BY 1, 2"""

COMPANY_SHARE_TREND_SQL = f"""WITH {q.CLEANED},
c AS (SELECT {q.title_case('company_name')} AS company_name, CAST(date_trunc('month', {q.day()}) AS DATE) AS month_start,
             count(*) AS postings FROM cleaned WHERE date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, sum(postings) OVER (PARTITION BY month_start) AS total FROM c)
SELECT company_name, month_start, postings, {q.pct('postings', 'total')} AS share_perc FROM m"""

TITLE_CLASS_TOP_SKILLS_SQL = f"""WITH {q.CLEANED},
titles AS (SELECT DISTINCT title FROM cleaned),
hits AS (SELECT x.title, min(r.rule_order) AS first_order FROM titles x JOIN title_rules r
         ON (r.match_kind = 'contains' AND {q.whole_word_match('lower(x.title)', 'r.pattern')})
            OR (r.match_kind = 'equals' AND lower(x.title) = r.pattern)
         GROUP BY x.title),
labels AS (SELECT rule_order, min(label) AS label FROM title_rules GROUP BY rule_order),
lab AS (SELECT coalesce(l.label, {q.title_case('c.title')}) AS title_class,
               list_distinct({q.quoted('c.description_tokens')}) AS skills
        FROM cleaned c LEFT JOIN hits h ON c.title = h.title LEFT JOIN labels l ON h.first_order = l.rule_order),
tot AS (SELECT title_class, count(*) AS total FROM lab GROUP BY title_class),
s AS (SELECT title_class, unnest(skills) AS skill FROM lab),
g AS (SELECT title_class, skill, count(*) AS postings FROM s GROUP BY title_class, skill),
r AS (SELECT g.*, t.total,
             row_number() OVER (PARTITION BY g.title_class ORDER BY g.postings DESC, g.skill) AS rk
      FROM g JOIN tot t ON g.title_class IS NOT DISTINCT FROM t.title_class)
SELECT title_class, CAST(rk AS INTEGER) AS skill_rank, skill, postings, {q.pct('postings', 'total')} AS share_perc
FROM r WHERE rk <= 5"""
