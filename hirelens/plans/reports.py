"""The core listing reports.

Each takes the cleaned postings (``operators.drop_malformed`` of an export)
and returns a lazy DataFrame. By default a report computes what the
original analysis computed, quirks included; ``corrected=True`` variants
fix what was plainly not meant (case-sensitive rules, a maximum taken over
text, labels cleaned after grouping, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import amount, currency, percent
from hirelens.functions.text import (
    is_digits,
    is_plain_decimal,
    list_pieces,
    list_tags,
    listing_day,
    quoted_items,
    strip_spaces,
    title_case,
    without_via_chars,
    without_via_prefix,
)
from hirelens.operators.calendar import change_from_previous, missing_days
from hirelens.operators.distribution import amount_counts, distribution
from hirelens.operators.labels import labelled_counts, with_rule_labels
from hirelens.operators.ranking import count_by, ordered_top, rank_by_value, top_counts
from hirelens.operators.tags import flag_columns, item_frequency
from hirelens.plans import duckdb_sql as q

# The scraping period covered by the exports, inclusive.
PERIOD_START = "2022-11-04"
PERIOD_END = "2024-03-22"

# Benefits the benefit reports look for, matched exactly.
BENEFITS: tuple[str, ...] = ("Health insurance", "Dental insurance", "Paid time off")
BENEFIT_FLAGS: tuple[tuple[str, str], ...] = (
    ("health_insurance", "Health insurance"),
    ("dental_insurance", "Dental insurance"),
    ("paid_time_off", "Paid time off"),
)

# Decimal places that the reference SQL below reads pay with.
PAY_SCALE = 4


def description_digest(c: str = "description") -> Column:
    """SHA-256 of an advert text: a fixed 64-character stand-in for texts of
    up to ~175,000 characters when they are only compared for equality
    (grouping keys, distinct counts). NULL stays NULL."""
    return F.sha2(F.col(c), 256)


# ---------------------------------------------------------------- counts


def record_count(jobs: DataFrame) -> DataFrame:
    """Number of cleaned listings, repeats included; 0 when empty."""
    return jobs.agg(F.count(F.lit(1)).alias("record_count"))


def unique_descriptions(jobs: DataFrame) -> DataFrame:
    """Distinct non-NULL advert texts, compared exactly (through their
    SHA-256 digests, so the shuffle moves 32 bytes per text)."""
    return jobs.agg(F.count_distinct(description_digest()).alias("total_unique_records"))


def days_without_postings(jobs: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Days of the inclusive period with no cleaned listing (scraper outages)."""
    days = jobs.select(listing_day("date").alias("_day"))
    return missing_days(days, "_day", start, end, "post_date")


def repeated_postings(jobs: DataFrame, n: int | None = 20) -> DataFrame:
    """The ``n`` largest groups of listings sharing company and advert text.

    Texts are grouped by digest. Ties are broken by company, then text; the
    text is not shown, so ordering by its digest gives the same rows.
    """
    groups = (
        jobs.groupBy("company_name", description_digest().alias("_text"))
        .agg(F.count(F.lit(1)).alias("same_post_count"))
        .where(F.col("same_post_count") >= 2)
    )
    return ordered_top(groups, "same_post_count", ["company_name", "_text"], n).select(
        "company_name", "same_post_count"
    )


SAMPLE_COLUMNS = ("data_job_id", "idx", "title", "company_name", "job_location", "via", "description_tokens")


def sample_postings(jobs: DataFrame, n: int = 5, seed: int | None = None) -> DataFrame:
    """``n`` listings drawn uniformly without replacement.

    Each row gets a random sort key and the ``n`` smallest are kept
    (a per-task top-n and a merge; no full sort). With a seed the key is a
    hash of the seed, the row and the number of the copy among identical rows,
    so the draw does not depend on how the data is partitioned.
    """
    picked = jobs.select(*SAMPLE_COLUMNS)
    if seed is None:
        key = F.rand()
    else:
        counted = picked.groupBy(*SAMPLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
        numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        key = F.xxhash64(F.lit(seed), "_copy", *SAMPLE_COLUMNS)
        return numbered.orderBy(key).limit(n).select(*SAMPLE_COLUMNS)
    return picked.orderBy(key).limit(n)


def salary_coverage(jobs: DataFrame) -> DataFrame:
    """Listings without a standardized salary, as a count and a percentage."""
    totals = jobs.agg(
        F.count(F.lit(1)).alias("total_record_count"),
        F.count_if(F.col("salary_standardized").isNull()).alias("no_salary_count"),
    )
    return totals.select(
        "total_record_count",
        "no_salary_count",
        (F.col("total_record_count") - F.col("no_salary_count")).alias("record_diff"),
        percent(F.col("no_salary_count"), F.col("total_record_count")).alias("no_salary_percentage"),
    )


# ---------------------------------------------------------------- pay


def _pay_columns(stats: DataFrame, label: str, prefix: str) -> DataFrame:
    return stats.select(
        F.col("key").alias(label),
        F.col("rows").alias("number_of_jobs"),
        currency("min").alias(f"{prefix}_min"),
        currency("mean").alias(f"{prefix}_avg"),
        currency("p25").alias(f"{prefix}_25_perc"),
        currency("median").alias(f"{prefix}_median"),
        currency("p75").alias(f"{prefix}_75_perc"),
        currency("mode").alias(f"{prefix}_mode"),
        currency("max").alias(f"{prefix}_max"),
    )


def merged_schedule(jobs: DataFrame, schedule_groups: DataFrame, null_label: str) -> DataFrame:
    """Adds ``_schedule``: the schedule's group where the group table lists
    it (exact match), ``null_label`` for a NULL schedule, else the schedule.

    The group table is a handful of rows; the join is planned from its
    size (a broadcast when small, a shuffle join otherwise).
    """
    groups = schedule_groups.select(
        F.col("schedule_type").alias("_st"), F.col("schedule_group").alias("_group")
    )
    joined = jobs.join(groups, jobs["schedule_type"] == groups["_st"], "left")
    label = F.coalesce(F.col("_group"), F.col("schedule_type"), F.lit(null_label))
    return joined.withColumn("_schedule", label).drop("_st", "_group")


def hourly_pay_stats(jobs: DataFrame, schedule_groups: DataFrame, corrected: bool = False) -> DataFrame:
    """Hourly pay per merged employment type, shown as currency.

    Default: whole-number pay only, NULL schedule labelled 'Uknown' (sic)
    and the maximum taken over the text, so '9' beats '61'.
    ``corrected=True``: decimal pay accepted, 'Unknown', numeric maximum.
    """
    pay = F.col("salary_hourly")
    if corrected:
        rows = merged_schedule(jobs.where(is_plain_decimal(pay)), schedule_groups, "Unknown")
        counts = amount_counts(rows, F.col("_schedule"), amount(pay))
    else:
        rows = merged_schedule(jobs.where(is_digits(pay)), schedule_groups, "Uknown")
        counts = amount_counts(rows, F.col("_schedule"), amount(pay), top=pay)
    return _pay_columns(distribution(counts), "hourly_rate_schedule_type", "hourly")


def yearly_pay_stats(jobs: DataFrame, corrected: bool = False) -> DataFrame:
    """Yearly pay per employment type, shown as currency.

    Default: whole-number pay only, grouped on the stored schedule with the
    NULL group labelled 'Unknown' afterwards (so two rows can read
    'Unknown'). ``corrected=True``: decimal pay accepted and NULL merged
    into 'Unknown' before grouping.
    """
    pay = F.col("salary_yearly")
    if corrected:
        rows = jobs.where(is_plain_decimal(pay))
        key = F.coalesce(F.col("schedule_type"), F.lit("Unknown"))
        stats = distribution(amount_counts(rows, key, amount(pay)))
    else:
        rows = jobs.where(is_digits(pay))
        stats = distribution(amount_counts(rows, F.col("schedule_type"), amount(pay)))
        stats = stats.withColumn("key", F.coalesce("key", F.lit("Unknown")))
    return _pay_columns(stats, "yearly_rate_schedule_type", "yearly")


# ---------------------------------------------------------------- skills


def top_skills(jobs: DataFrame, n: int | None = 5, corrected: bool = False) -> DataFrame:
    """The ``n`` most listed skills and their share of all cleaned listings.

    Skills are counted over listings with a position (``idx`` not NULL),
    repeats within a list included; the share divides by every cleaned
    listing. Default items keep their single quotes (``'sql'``);
    ``corrected=True`` reads quoted strings without quotes.
    """
    items = quoted_items("description_tokens") if corrected else list_pieces("description_tokens")
    counted = item_frequency(jobs.where(F.col("idx").isNotNull()), items, "technical_skills", "frequency")
    total = jobs.agg(F.count(F.lit(1))).scalar()
    shares = counted.select("technical_skills", "frequency", percent(F.col("frequency"), total).alias("freq_perc"))
    return ordered_top(shares, "frequency", ["technical_skills"], n)


# ---------------------------------------------------------------- employers, titles, boards, places


def top_companies(jobs: DataFrame, n: int | None = 20, corrected: bool = False) -> DataFrame:
    """Employers with the most listings.

    Default: grouped on the stored name, shown in title case, so 'ACME' and
    'acme' are two rows that both read 'Acme'. ``corrected=True`` groups on
    the title-cased name. Either way the title case runs on distinct names
    only, after the per-name counts.
    """
    if corrected:
        counts = labelled_counts(jobs, "company_name", title_case("company_name"), "company_name", "number_of_posts")
        return ordered_top(counts, "number_of_posts", ["company_name"], n)
    top = top_counts(jobs, ["company_name"], "number_of_posts", n)
    return top.select(title_case("company_name").alias("company_name"), "number_of_posts")


def top_titles(jobs: DataFrame, title_rules: DataFrame, n: int | None = 10, corrected: bool = False) -> DataFrame:
    """Title classes from the ordered title rules, most frequent first.

    Default: rules match the stored title case-sensitively (as originally
    written, so many miss). ``corrected=True``: lower-cased titles, whole
    word matches. Unmatched titles are shown in title case.
    """
    per_title = jobs.groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
    labelled = with_rule_labels(per_title, "title", title_rules, "job_titles", case_blind=corrected)
    counts = labelled.groupBy("job_titles").agg(F.sum("_n").cast("bigint").alias("title_count"))
    return ordered_top(counts, "title_count", ["job_titles"], n)


def top_platforms(jobs: DataFrame, n: int | None = 10, corrected: bool = False) -> DataFrame:
    """Job boards with the most listings (non-NULL ``via`` counted).

    Default: grouped on the stored board and shown with every leading
    'v', 'i', 'a' and space stripped. ``corrected=True``: only a leading
    'via ' is removed, before grouping.
    """
    if corrected:
        boards = jobs.select(without_via_prefix("via").alias("platform"), "via")
        return top_counts(boards, ["platform"], "web_count", n, counted="via")
    top = top_counts(jobs, ["via"], "web_count", n, counted="via")
    return top.select(without_via_chars("via").alias("platform"), "web_count")


def top_locations(jobs: DataFrame, n: int | None = 10) -> DataFrame:
    """Locations with the most listings, padding spaces trimmed first."""
    places = jobs.select(strip_spaces("job_location").alias("job_location"))
    return top_counts(places, ["job_location"], "job_opportunities", n, counted="job_location")


# ---------------------------------------------------------------- benefits and tags


def benefit_frequency(jobs: DataFrame, benefits: Sequence[str] = BENEFITS, n: int | None = 10) -> DataFrame:
    """Occurrences of each benefit tag; benefits never seen give no row.

    Non-benefit tags are dropped before the shuffle."""
    counts = item_frequency(
        jobs, list_tags("extensions"), "benefits", "benefits_count", keep=F.col("benefits").isin(list(benefits))
    )
    return ordered_top(counts, "benefits_count", ["benefits"], n)


def digit_free_tags(extensions: str = "extensions") -> Column:
    """Tags without any ASCII digit, sorted, repeats kept."""
    kept = F.filter(list_tags(extensions), lambda t: ~t.rlike("[0-9]"))
    return F.array_sort(kept)


def posting_benefits(jobs: DataFrame) -> DataFrame:
    """Per listing: id, employer in title case and its digit-free tags.

    Listings left with no tag drop out. Row-wise array work only, no
    shuffle: ids are unique after ingest, so there is nothing to regroup.
    """
    tagged = jobs.select(
        "data_job_id", title_case("company_name").alias("company_name"), digit_free_tags().alias("benefits")
    )
    return tagged.where(F.size("benefits") > 0)


def _first_by_id(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("data_job_id").asc_nulls_last()).limit(n)


def company_benefits_preview(jobs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` listings of :func:`posting_benefits` by id."""
    return _first_by_id(posting_benefits(jobs), n).select("company_name", "benefits")


def benefit_flags(jobs: DataFrame, n: int = 10, flags: Sequence[tuple[str, str]] = BENEFIT_FLAGS) -> DataFrame:
    """Yes/No per benefit for the first ``n`` listings by id."""
    first = _first_by_id(posting_benefits(jobs), n)
    return first.select("company_name", *flag_columns(F.col("benefits"), flags))


# ---------------------------------------------------------------- time


def _year_prefilter(year: int) -> Column:
    """A text range on the raw date that Parquet can use to skip row groups;
    every date text of ``year`` starts with 'YYYY-'."""
    return (F.col("date") >= F.lit(f"{year}-")) & (F.col("date") < F.lit(f"{year + 1}-"))


def monthly_postings(jobs: DataFrame, year: int) -> DataFrame:
    """Listings per month of ``year`` with the change from the previous
    listed month of that year (empty months skipped, first month NULL)."""
    dated = jobs.where(_year_prefilter(year)).select(listing_day("date").alias("_day"))
    months = (
        dated.where(F.year("_day") == year)
        .groupBy(F.trunc("_day", "month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    changed = change_from_previous(months, "_month", "job_count", "month_over_month")
    return changed.orderBy("_month").select(
        F.date_format("_month", "MMMM").alias("job_month"), "job_count", "month_over_month"
    )


def busiest_days(jobs: DataFrame, n: int = 5) -> DataFrame:
    """Days holding one of the ``n`` highest distinct daily counts (dense
    ranking, ties kept; NULL dates form one group)."""
    daily = count_by(jobs.select(listing_day("date").alias("single_day")), ["single_day"], "daily_job_count")
    ranked = rank_by_value(daily, "daily_job_count", "_rank", dense=True)
    return ranked.where(F.col("_rank") <= n).select("single_day", "daily_job_count")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same questions written independently in DuckDB's dialect; the tests
# compare each report with its SQL on the sample tables.


RECORD_COUNT_SQL = f"WITH {q.CLEANED} SELECT count(*) AS record_count FROM cleaned"

UNIQUE_DESCRIPTIONS_SQL = (
    f"WITH {q.CLEANED} SELECT count(DISTINCT description) AS total_unique_records FROM cleaned"
)

DAYS_WITHOUT_POSTINGS_SQL = f"""WITH {q.CLEANED},
days AS (SELECT CAST(d AS DATE) AS post_date
         FROM range(DATE '{PERIOD_START}', DATE '{PERIOD_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
seen AS (SELECT DISTINCT {q.day()} AS post_date FROM cleaned WHERE date IS NOT NULL)
SELECT post_date FROM days WHERE post_date NOT IN (SELECT post_date FROM seen)"""

REPEATED_POSTINGS_SQL = f"""WITH {q.CLEANED}
SELECT company_name, count(*) AS same_post_count FROM cleaned
GROUP BY company_name, description HAVING count(*) >= 2
ORDER BY same_post_count DESC, company_name ASC NULLS LAST, description ASC NULLS LAST LIMIT 20"""

SALARY_COVERAGE_SQL = f"""WITH {q.CLEANED},
t AS (SELECT count(*) AS a, count(*) FILTER (WHERE salary_standardized IS NULL) AS b FROM cleaned)
SELECT a AS total_record_count, b AS no_salary_count, a - b AS record_diff,
       {q.pct('b', 'a')} AS no_salary_percentage FROM t"""

_HOURLY_ROWS = """SELECT {label} AS k, {units} AS u, salary_hourly AS m
FROM cleaned c LEFT JOIN schedule_groups g ON c.schedule_type = g.schedule_type
WHERE {test}"""

HOURLY_PAY_STATS_SQL = q.pay_stats(
    _HOURLY_ROWS.format(
        label="coalesce(g.schedule_group, c.schedule_type, 'Uknown')",
        units="CAST(salary_hourly AS BIGINT)",
        test="regexp_full_match(salary_hourly, '[0-9]+')",
    ),
    "stats.k", "hourly", 0, text_max=True,
)

HOURLY_PAY_STATS_CORRECTED_SQL = q.pay_stats(
    _HOURLY_ROWS.format(
        label="coalesce(g.schedule_group, c.schedule_type, 'Unknown')",
        units=f"CAST(CAST(salary_hourly AS DECIMAL(38,{PAY_SCALE})) * {10**PAY_SCALE} AS BIGINT)",
        test=r"regexp_full_match(salary_hourly, '[0-9]+(\.[0-9]+)?')",
    ),
    "stats.k", "hourly", PAY_SCALE,
)

YEARLY_PAY_STATS_SQL = q.pay_stats(
    """SELECT schedule_type AS k, CAST(salary_yearly AS BIGINT) AS u, NULL AS m FROM cleaned
WHERE regexp_full_match(salary_yearly, '[0-9]+')""",
    "coalesce(stats.k, 'Unknown')", "yearly", 0,
)

YEARLY_PAY_STATS_CORRECTED_SQL = q.pay_stats(
    f"""SELECT coalesce(schedule_type, 'Unknown') AS k,
  CAST(CAST(salary_yearly AS DECIMAL(38,{PAY_SCALE})) * {10**PAY_SCALE} AS BIGINT) AS u, NULL AS m FROM cleaned
WHERE regexp_full_match(salary_yearly, '[0-9]+(\\.[0-9]+)?')""",
    "stats.k", "yearly", PAY_SCALE,
)


def _top_skills_sql(items: str) -> str:
    return f"""WITH {q.CLEANED},
total AS (SELECT count(*) AS n FROM cleaned),
skills AS (SELECT unnest({items}) AS technical_skills FROM cleaned WHERE idx IS NOT NULL),
counted AS (SELECT technical_skills, count(*) AS frequency FROM skills GROUP BY technical_skills)
SELECT technical_skills, frequency, {q.pct('frequency', '(SELECT n FROM total)')} AS freq_perc
FROM counted ORDER BY frequency DESC, technical_skills ASC LIMIT 5"""


TOP_SKILLS_SQL = _top_skills_sql(q.pieces("description_tokens"))
TOP_SKILLS_CORRECTED_SQL = _top_skills_sql(q.quoted("description_tokens"))

TOP_COMPANIES_SQL = f"""WITH {q.CLEANED},
top AS (SELECT company_name, count(*) AS number_of_posts FROM cleaned GROUP BY company_name
        ORDER BY number_of_posts DESC, company_name ASC NULLS LAST LIMIT 20)
SELECT {q.title_case('company_name')} AS company_name, number_of_posts FROM top"""

TOP_COMPANIES_CORRECTED_SQL = f"""WITH {q.CLEANED}
SELECT {q.title_case('company_name')} AS company_name, count(*) AS number_of_posts FROM cleaned
GROUP BY 1 ORDER BY number_of_posts DESC, company_name ASC NULLS LAST LIMIT 20"""


def _top_titles_sql(corrected: bool) -> str:
    probe = "lower(c.title)" if corrected else "c.title"
    if corrected:
        contains = (
            rf"regexp_matches(' ' || {probe} || ' ', '[^\p{{L}}\p{{Nd}}]' || "
            rf"regexp_escape(r.pattern) || '[^\p{{L}}\p{{Nd}}]')"
        )
    else:
        contains = f"contains({probe}, r.pattern)"
    return f"""WITH {q.CLEANED},
titles AS (SELECT title, count(*) AS n FROM cleaned GROUP BY title),
hits AS (SELECT c.title, min(r.rule_order) AS first_order FROM titles c JOIN title_rules r
         ON (r.match_kind = 'contains' AND {contains}) OR (r.match_kind = 'equals' AND {probe} = r.pattern)
         GROUP BY c.title),
labels AS (SELECT rule_order, min(label) AS label FROM title_rules GROUP BY rule_order),
labelled AS (SELECT coalesce(l.label, {q.title_case('t.title')}) AS job_titles, t.n
             FROM titles t LEFT JOIN hits h ON t.title = h.title LEFT JOIN labels l ON h.first_order = l.rule_order)
SELECT job_titles, sum(n)::BIGINT AS title_count FROM labelled GROUP BY job_titles
ORDER BY title_count DESC, job_titles ASC NULLS LAST LIMIT 10"""


TOP_TITLES_SQL = _top_titles_sql(False)
TOP_TITLES_CORRECTED_SQL = _top_titles_sql(True)

TOP_PLATFORMS_SQL = f"""WITH {q.CLEANED},
top AS (SELECT via, count(via) AS web_count FROM cleaned GROUP BY via
        ORDER BY web_count DESC, via ASC NULLS LAST LIMIT 10)
SELECT ltrim(via, 'via ') AS platform, web_count FROM top"""

TOP_PLATFORMS_CORRECTED_SQL = f"""WITH {q.CLEANED}
SELECT {q.via_prefix_removed()} AS platform, count(via) AS web_count FROM cleaned
GROUP BY 1 ORDER BY web_count DESC, platform ASC NULLS LAST LIMIT 10"""

TOP_LOCATIONS_SQL = f"""WITH {q.CLEANED}
SELECT trim(job_location, ' ') AS job_location, count(job_location) AS job_opportunities FROM cleaned
GROUP BY 1 ORDER BY job_opportunities DESC, job_location ASC NULLS LAST LIMIT 10"""

BENEFIT_FREQUENCY_SQL = f"""WITH {q.CLEANED},
t AS (SELECT unnest({q.tags('extensions')}) AS benefits FROM cleaned)
SELECT benefits, count(*) AS benefits_count FROM t
WHERE benefits IN ('Health insurance', 'Dental insurance', 'Paid time off')
GROUP BY benefits ORDER BY benefits_count DESC, benefits LIMIT 10"""

_POSTING_BENEFITS_CTE = f"""pb AS (
  SELECT data_job_id, {q.title_case('company_name')} AS company_name,
         list_sort(list_filter({q.tags('extensions')}, lambda t: NOT regexp_matches(t, '[0-9]'))) AS benefits
  FROM cleaned)"""

POSTING_BENEFITS_SQL = f"""WITH {q.CLEANED}, {_POSTING_BENEFITS_CTE}
SELECT data_job_id, company_name, benefits FROM pb WHERE len(benefits) > 0"""

COMPANY_BENEFITS_PREVIEW_SQL = f"""WITH {q.CLEANED}, {_POSTING_BENEFITS_CTE}
SELECT company_name, benefits FROM pb WHERE len(benefits) > 0
ORDER BY data_job_id ASC NULLS LAST LIMIT 10"""

BENEFIT_FLAGS_SQL = f"""WITH {q.CLEANED}, {_POSTING_BENEFITS_CTE},
first AS (SELECT * FROM pb WHERE len(benefits) > 0 ORDER BY data_job_id ASC NULLS LAST LIMIT 10)
SELECT company_name,
  CASE WHEN list_contains(benefits, 'Health insurance') THEN 'Yes' ELSE 'No' END AS health_insurance,
  CASE WHEN list_contains(benefits, 'Dental insurance') THEN 'Yes' ELSE 'No' END AS dental_insurance,
  CASE WHEN list_contains(benefits, 'Paid time off') THEN 'Yes' ELSE 'No' END AS paid_time_off
FROM first"""


def _monthly_sql(year: int) -> str:
    return f"""WITH {q.CLEANED},
m AS (SELECT date_trunc('month', {q.day()}) AS month, count(*) AS job_count FROM cleaned
      WHERE date IS NOT NULL AND year({q.day()}) = {year} GROUP BY 1),
w AS (SELECT month, job_count, lag(job_count) OVER (ORDER BY month) AS prev FROM m)
SELECT strftime(month, '%B') AS job_month, job_count, {q.pct('job_count - prev', 'prev')} AS month_over_month
FROM w ORDER BY month"""


MONTHLY_POSTINGS_2023_SQL = _monthly_sql(2023)
MONTHLY_POSTINGS_2024_SQL = _monthly_sql(2024)

BUSIEST_DAYS_SQL = f"""WITH {q.CLEANED},
d AS (SELECT {q.day()} AS single_day, count(*) AS daily_job_count FROM cleaned GROUP BY 1),
r AS (SELECT *, dense_rank() OVER (ORDER BY daily_job_count DESC) AS rk FROM d)
SELECT single_day, daily_job_count FROM r WHERE rk <= 5"""
