"""The update feed: merging re-exports into the postings, what they change,
how late they arrive and which listings they add."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.functions.text import listing_day
from hirelens.operators.versions import newest_rows, with_places
from hirelens.plans import duckdb_sql as q
from hirelens.schema import POSTING_COLUMNS, TEXT_COLUMNS

KEY = "data_job_id"
SINCE = "exported_at"
# Versions of a listing are ordered by export time, then by scraper token.
VERSION_ORDER = (SINCE, "job_id")
#: What decides between listings with one id and export time: the scraper token, then all columns in table order.
TIE_ORDER = ("job_id", *(c for c in POSTING_COLUMNS if c != "job_id"))
LATE_AFTER_DAYS = 14


def as_versions(postings: DataFrame) -> DataFrame:
    """Export rows as versions with no export time (they lose to any update)."""
    return postings.select(*POSTING_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("exported_at"))


def located_versions(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows of the export (without an export time) and of its updates, each with its place.

    Both tables are read from Parquet files.
    """
    return as_versions_with_places(postings).unionByName(with_places(updates))


def as_versions_with_places(postings: DataFrame) -> DataFrame:
    located = with_places(postings)
    return located.select(*POSTING_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(SINCE), "place")


def newest_listings(rows: DataFrame) -> DataFrame:
    """Each id's newest row among ``rows`` with places, unchanged; rows without an id are left out."""
    return newest_rows(rows.where(F.col(KEY).isNotNull()), [KEY], list(VERSION_ORDER), TIE_ORDER, [*POSTING_COLUMNS, SINCE])


def merge_posting_updates(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per non-NULL id: its newest update (greatest ``exported_at``,
    then greatest ``job_id``), or its export row when it has no update.

    The result depends only on the set of rows, not on arrival order or
    batching, so applying the updates in any split gives the same table and
    re-applying them changes nothing. Both tables are read from Parquet files; their advert
    texts are neither sorted nor moved to find the newest rows.
    """
    return newest_listings(located_versions(postings, updates))


def _single_row_ids(postings: DataFrame) -> DataFrame:
    """Export rows whose id is carried by one distinct row only (exact
    repeats of that row allowed)."""
    body = F.struct(*[F.col(c) for c in TEXT_COLUMNS])
    per_id = postings.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min(body).alias("_lo"), F.max(body).alias("_hi")
    )
    single = per_id.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    return single.select(KEY, *[F.col(f"_lo.{c}").alias(c) for c in TEXT_COLUMNS])


def update_field_changes(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Per column: update rows whose value differs from the listing's export
    row (NULL vs value differs, NULL vs NULL does not), and all compared
    rows. Ids with several different export rows are left out."""
    exported = postings.join(updates.select(KEY).distinct(), KEY, "left_semi")
    base = _single_row_ids(exported).select(KEY, *[F.col(c).alias(f"_b_{c}") for c in TEXT_COLUMNS])
    pairs = updates.select(KEY, *TEXT_COLUMNS).join(base, KEY, "inner")
    measures = [F.count(F.lit(1)).alias("_pairs")] + [
        F.count_if(~F.col(c).eqNullSafe(F.col(f"_b_{c}"))).alias(f"_c{i}") for i, c in enumerate(TEXT_COLUMNS)
    ]
    totals = pairs.agg(*measures)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("changed_rows")) for i, c in enumerate(TEXT_COLUMNS)]
    )
    return totals.select(F.inline(entries), F.col("_pairs").alias("compared_rows"))


def _lagged(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("date").isNotNull()).withColumn(
        "lag_days", F.datediff(F.to_date("exported_at"), listing_day("date"))
    )


def update_latency_stats(updates: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per export month: update rows, median days from listing date to
    export, rows later than ``late_after`` days and their share."""
    stats = _lagged(updates).groupBy(F.trunc(F.to_date("exported_at"), "month").alias("export_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("lag_days", 0.5).alias("median_lag_days"),
        F.count_if(F.col("lag_days") > late_after).alias("late_rows"),
    )
    return stats.withColumn("late_perc", percent(F.col("late_rows"), F.col("rows")))


def late_update_rows(updates: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Update rows exported more than ``late_after`` days after their
    listing's date, for audit."""
    late = _lagged(updates).where(F.col("lag_days") > late_after)
    return late.select(KEY, "date", "exported_at", F.col("lag_days").cast("int"))


def new_listings_per_day(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Per export day: ids first seen in the update feed (absent from the
    export), counted on the day of their first export."""
    known = postings.select(KEY).where(F.col(KEY).isNotNull())
    fresh = updates.select(KEY, "exported_at").join(known, KEY, "left_anti")
    first = fresh.groupBy(KEY).agg(F.min("exported_at").alias("_first"))
    return first.groupBy(F.to_date("_first").alias("export_day")).agg(F.count(F.lit(1)).alias("new_listings"))


def update_conflicts(updates: DataFrame) -> DataFrame:
    """Re-exports of one listing at the same ``exported_at`` that are not
    all the same row: ties the merge can only break by scraper token.

    Per (id, export time) with differing rows: how many rows, how many
    distinct rows, and how many distinct pay and schedule values (NULL
    counted as a value). Rows are first counted by a digest of their columns,
    so only short rows are shuffled and told apart.
    """
    row = F.sha2(F.to_json(F.struct(*POSTING_COLUMNS), {"ignoreNullFields": "false"}), 256)
    distinct = updates.groupBy(KEY, "exported_at", row.alias("row"), "salary_standardized", "schedule_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    groups = distinct.groupBy(KEY, "exported_at").agg(
        F.sum("n").alias("versions"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct("salary_standardized")).alias("pay_values"),
        F.count_distinct(F.struct("schedule_type")).alias("schedule_values"),
    )
    return groups.where(F.col("distinct_rows") > 1)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ALL = ", ".join(POSTING_COLUMNS)

MERGE_POSTING_UPDATES_SQL = f"""WITH v AS (
  SELECT {_ALL}, CAST(NULL AS TIMESTAMP) AS exported_at FROM job_postings WHERE data_job_id IS NOT NULL
  UNION ALL SELECT {_ALL}, exported_at FROM posting_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY data_job_id
        ORDER BY exported_at DESC NULLS LAST, job_id DESC NULLS LAST,
        {", ".join(f"{c} DESC NULLS LAST" for c in TEXT_COLUMNS if c != "job_id")}) AS rn FROM v)
SELECT {_ALL}, exported_at FROM r WHERE rn = 1"""

_CMP = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS DISTINCT FROM b_{c}) AS changed_rows, "
    f"count(*) AS compared_rows FROM pairs" for c in TEXT_COLUMNS
)
UPDATE_FIELD_CHANGES_SQL = f"""WITH d AS (SELECT DISTINCT * FROM job_postings WHERE data_job_id IS NOT NULL),
single AS (SELECT * FROM d WHERE data_job_id IN (SELECT data_job_id FROM d GROUP BY 1 HAVING count(*) = 1)),
pairs AS (SELECT {", ".join(f"u.{c}" for c in TEXT_COLUMNS)}, {", ".join(f"b.{c} AS b_{c}" for c in TEXT_COLUMNS)}
          FROM posting_updates u JOIN single b ON u.data_job_id = b.data_job_id)
{_CMP}"""

_LAGGED = (
    f"lagged AS (SELECT *, CAST(exported_at AS DATE) - {q.day()} AS lag_days "
    "FROM posting_updates WHERE date IS NOT NULL)"
)

UPDATE_LATENCY_STATS_SQL = f"""WITH {_LAGGED},
g AS (SELECT CAST(date_trunc('month', exported_at) AS DATE) AS export_month, count(*) AS rows,
             quantile_cont(lag_days, 0.5) AS median_lag_days,
             count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) AS late_rows FROM lagged GROUP BY 1)
SELECT export_month, rows, median_lag_days, late_rows, {q.pct('late_rows', 'rows')} AS late_perc FROM g"""

LATE_UPDATE_ROWS_SQL = f"""WITH {_LAGGED}
SELECT data_job_id, date, exported_at, CAST(lag_days AS INTEGER) AS lag_days FROM lagged
WHERE lag_days > {LATE_AFTER_DAYS}"""

NEW_LISTINGS_PER_DAY_SQL = """WITH fresh AS (
  SELECT data_job_id, min(exported_at) AS first FROM posting_updates
  WHERE data_job_id NOT IN (SELECT data_job_id FROM job_postings WHERE data_job_id IS NOT NULL)
  GROUP BY data_job_id)
SELECT CAST(first AS DATE) AS export_day, count(*) AS new_listings FROM fresh GROUP BY 1"""

UPDATE_CONFLICTS_SQL = f"""SELECT data_job_id, exported_at, count(*) AS versions,
       count(DISTINCT ({_ALL})) AS distinct_rows,
       count(DISTINCT {{'v': salary_standardized}}) AS pay_values,
       count(DISTINCT {{'v': schedule_type}}) AS schedule_values
FROM posting_updates GROUP BY data_job_id, exported_at HAVING count(DISTINCT ({_ALL})) > 1"""
