"""The history of listings, and the tables that describe their newest or a past state."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import (
    is_plain_decimal,
    quoted_items,
    strip_spaces,
    title_case,
    without_via_prefix,
)
from hirelens.operators.cleaning import well_formed_position
from hirelens.operators.labels import with_rule_labels
from hirelens.operators.versions import fetch_rows, greatest_rows, newest_rows, version_spans
from hirelens.plans import duckdb_sql as q
from hirelens.plans.updates import KEY, SINCE, TIE_ORDER, as_versions, located_versions
from hirelens.schema import POSTING_COLUMNS

FIRST_REVIEW, LAST_REVIEW = date(2022, 11, 30), date(2024, 3, 31)


def listing_states(rows: DataFrame) -> DataFrame:
    """One state for each id and export time, as digest and place (see :data:`TIE_ORDER`)."""
    return greatest_rows(rows.where(F.col(KEY).isNotNull()), [KEY, SINCE], ["job_id"], TIE_ORDER)


def posting_history(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each listing, with the time span for which it was valid.

    An id's states are its export row and its updates in the order of their export times. A
    state that equals the one before it in all columns adds no version. ``valid_from`` is
    NULL for a version that starts with the export, ``valid_to`` for the newest one. Rows
    without an id have no history. Neither arrival order nor repeated rows matter.
    """
    rows = located_versions(postings, updates)
    versions = version_spans(listing_states(rows), KEY, SINCE).drop(KEY)
    return fetch_rows(rows, versions, *POSTING_COLUMNS)


def postings_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The listings as they were known at ``moment``, from the history that :func:`posting_history` gives.

    An update counts from its export time on. Listings of the first export are always known.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*POSTING_COLUMNS)


def set_aside(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """The unchanged rows that :func:`analysis_postings` leaves out: those with a malformed position or no id."""
    rows = as_versions(postings).unionByName(updates)
    return rows.where(~well_formed_position() | F.col(KEY).isNull())


def posting_day() -> Column:
    """The date at the start of ``date``; NULL where there is none."""
    return F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd")


def analysis_postings(postings: DataFrame, updates: DataFrame, title_rules: DataFrame, schedule_groups: DataFrame) -> DataFrame:
    """One typed row for each listing, made from its newest well-formed version.

    Dates, pay and skills get types of their own, employers and titles are folded as in the
    corrected reports, and boards and places lose the scraper's decoration. A text that is no
    date or no plain number gives NULL; a listing without skills has an empty list. Advert
    texts are read only to tell versions apart.
    """
    rows = located_versions(postings, updates).where(well_formed_position())
    wanted = ("title", "company_name", "job_location", "via", "schedule_type", "work_from_home", "salary_standardized", "date", "description_tokens")
    newest = newest_rows(rows.where(F.col(KEY).isNotNull()), [KEY], [SINCE, "job_id"], TIE_ORDER, [KEY, *wanted])
    titles = with_rule_labels(newest.select("title").distinct(), "title", title_rules, "title_class", case_blind=True)
    groups = schedule_groups.select("schedule_type", "schedule_group")
    labelled = newest.join(titles.where("title is not null"), "title", "left").join(groups, "schedule_type", "left")
    return labelled.select(
        KEY,
        posting_day().alias("post_date"),
        "title_class",
        title_case("company_name").alias("company_name"),
        strip_spaces("job_location").alias("job_location"),
        without_via_prefix("via").alias("platform"),
        F.coalesce("schedule_group", "schedule_type").alias("schedule_group"),
        F.coalesce(F.col("work_from_home") == "True", F.lit(False)).alias("remote"),
        F.when(is_plain_decimal("salary_standardized"), F.col("salary_standardized").try_cast("double")).alias("yearly_pay"),
        F.coalesce(F.array_sort(F.array_distinct(quoted_items("description_tokens"))), F.array().cast("array<string>")).alias("skills"),
    )


def monthly_report_revisions(
    postings: DataFrame, updates: DataFrame, first: date = FIRST_REVIEW, last: date = LAST_REVIEW
) -> DataFrame:
    """What the report of each month said at that month's end and at every later one.

    A version enters the first review after its export and leaves it when the next one
    enters. So each version adds to one review and takes away from another, and running
    totals over the few reviews give the counts. ``first`` and ``last`` are month ends.
    """
    rows = located_versions(postings, updates).where(well_formed_position())
    spans = version_spans(listing_states(rows), KEY, SINCE).drop(KEY, "version")
    versions = fetch_rows(rows, spans, "date", "salary_standardized").withColumn("post_month", F.trunc(posting_day(), "month"))
    # greatest() passes over NULL: the first export is known from the first review on
    enters, leaves = (F.greatest(F.last_day(F.to_date(c)), F.lit(first)) for c in ("valid_from", "valid_to"))
    leaves = F.when(F.col("valid_to").isNotNull(), leaves)
    paid = F.col("salary_standardized").isNotNull().cast("long")
    steps = versions.where("post_month is not null").select(
        "post_month",
        F.inline(F.array(
            F.struct(enters.alias("as_of"), F.lit(1).cast("long").alias("listings"), paid.alias("paid_listings")),
            F.struct(leaves.alias("as_of"), F.lit(-1).cast("long").alias("listings"), (-paid).alias("paid_listings")),
        )),
    )
    steps = steps.where(F.col("as_of") <= F.lit(last)).groupBy("post_month", "as_of").agg(
        F.sum("listings").alias("listings"), F.sum("paid_listings").alias("paid_listings")
    )
    months = F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    reviews = steps.select("post_month").distinct().select("post_month", F.explode(F.transform(months, F.last_day)).alias("as_of"))
    so_far = Window.partitionBy("post_month").orderBy("as_of")
    totals = reviews.join(steps, ["post_month", "as_of"], "left").select(
        "as_of",
        "post_month",
        F.coalesce(F.sum("listings").over(so_far), F.lit(0)).alias("listings"),
        F.coalesce(F.sum("paid_listings").over(so_far), F.lit(0)).alias("paid_listings"),
    )
    before = F.coalesce(F.lag("listings").over(so_far), F.lit(0))
    revision = F.when(F.col("as_of") != F.last_day("post_month"), F.col("listings") - before)
    return totals.withColumn("revision", revision).where((F.col("post_month") <= F.col("as_of")) & (F.col("listings") > 0))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ALL = ", ".join(POSTING_COLUMNS)
_WELL_FORMED = "(idx IS NULL OR regexp_full_match(idx, '[0-9]+'))"


def _states(where: str = "true") -> str:
    """CTEs ``states`` (one row per id and export time) and ``versions`` (their changes)."""
    tie = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_ORDER)
    body = "{" + ", ".join(f"'{c}': {c}" for c in POSTING_COLUMNS) + "}"
    return f"""raw AS (SELECT {_ALL}, CAST(NULL AS TIMESTAMP) AS exported_at FROM job_postings
        UNION ALL SELECT {_ALL}, exported_at FROM posting_updates),
states AS (SELECT *, {body} AS body FROM raw WHERE data_job_id IS NOT NULL AND {where}
           QUALIFY row_number() OVER (PARTITION BY data_job_id, exported_at ORDER BY {tie}) = 1),
changes AS (SELECT *, row_number() OVER w = 1 OR lag(body) OVER w IS DISTINCT FROM body AS fresh FROM states
            WINDOW w AS (PARTITION BY data_job_id ORDER BY exported_at NULLS FIRST)),
versions AS (SELECT {_ALL}, CAST(row_number() OVER w AS INTEGER) AS version, exported_at AS valid_from,
                    lead(exported_at) OVER w AS valid_to FROM changes WHERE fresh
             WINDOW w AS (PARTITION BY data_job_id ORDER BY exported_at NULLS FIRST))"""


POSTING_HISTORY_SQL = f"WITH {_states()} SELECT * FROM versions"

#: Common tables up to ``newest``: each listing's newest well-formed version.
NEWEST_LISTINGS_CTES = f"""WITH {_states(_WELL_FORMED)},
newest AS (SELECT * FROM versions WHERE valid_to IS NULL)"""

ANALYSIS_POSTINGS_SQL = f"""{NEWEST_LISTINGS_CTES},
hits AS (SELECT t.title, min(r.rule_order) AS first_order FROM (SELECT DISTINCT title FROM newest) t JOIN title_rules r
         ON (r.match_kind = 'contains' AND {q.whole_word_match('lower(t.title)', 'r.pattern')})
            OR (r.match_kind = 'equals' AND lower(t.title) = r.pattern) GROUP BY t.title),
labels AS (SELECT rule_order, min(label) AS label FROM title_rules GROUP BY rule_order)
SELECT data_job_id, {q.day()} AS post_date, coalesce(l.label, {q.title_case('n.title')}) AS title_class,
       {q.title_case('company_name')} AS company_name, trim(job_location, ' ') AS job_location,
       {q.via_prefix_removed()} AS platform, coalesce(g.schedule_group, n.schedule_type) AS schedule_group,
       coalesce(work_from_home = 'True', false) AS remote,
       CASE WHEN regexp_full_match(salary_standardized, '[0-9]+(\\.[0-9]+)?') THEN CAST(salary_standardized AS DOUBLE) END AS yearly_pay,
       coalesce(list_sort(list_distinct({q.quoted('description_tokens')})), []) AS skills
FROM newest n LEFT JOIN hits h ON n.title = h.title LEFT JOIN labels l ON h.first_order = l.rule_order
     LEFT JOIN schedule_groups g ON n.schedule_type = g.schedule_type"""

MONTHLY_REPORT_REVISIONS_SQL = f"""WITH {_states(_WELL_FORMED)},
reviews AS (SELECT last_day(CAST(m AS DATE)) AS as_of
            FROM range(DATE '{FIRST_REVIEW:%Y-%m}-01', DATE '{LAST_REVIEW}', INTERVAL 1 MONTH) t(m)),
known AS (SELECT as_of, CAST(date_trunc('month', {q.day()}) AS DATE) AS post_month, salary_standardized FROM reviews
          JOIN versions ON (valid_from IS NULL OR CAST(valid_from AS DATE) <= as_of)
               AND (valid_to IS NULL OR CAST(valid_to AS DATE) > as_of) WHERE date IS NOT NULL),
counts AS (SELECT as_of, post_month, count(*) AS listings, count(salary_standardized) AS paid_listings
           FROM known WHERE post_month <= as_of GROUP BY ALL)
SELECT c.as_of, c.post_month, c.listings, c.paid_listings,
       CASE WHEN c.as_of <> last_day(c.post_month) THEN c.listings - coalesce(b.listings, 0) END AS revision
FROM counts c LEFT JOIN counts b ON b.post_month = c.post_month AND b.as_of = last_day(c.as_of - INTERVAL 1 MONTH)"""
