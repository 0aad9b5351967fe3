"""Loading, checking, cleaning and storing listing exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import listing_day
from hirelens.operators.cleaning import distinct_rows, drop_malformed, key_violations, malformed_rows
from hirelens.schema import POSTING_COLUMNS
from hirelens.sources.store import write_table

KEY = "data_job_id"


def store_postings(export: DataFrame, table_path: str) -> DataFrame:
    """Store an export, already bound to the fixed layout, as the postings
    table, replacing the previous one; returns the stored table.

    Nothing is filtered, cast, trimmed or de-duplicated: repeated rows and
    NULL or repeated ids are kept. Overwriting makes a second load of the
    same export leave one copy, not two.
    """
    return write_table(export.select(*POSTING_COLUMNS), table_path)


def store_cleaned(export: DataFrame, table_path: str) -> DataFrame:
    """Store the export's well-formed rows (the cleaned postings)."""
    return write_table(drop_malformed(export), table_path)


def store_malformed(export: DataFrame, table_path: str) -> DataFrame:
    """Store, apart from the cleaned table, the rows cleaning removes."""
    return write_table(malformed_rows(export), table_path)


def dedupe_postings(export: DataFrame) -> DataFrame:
    """One copy of every distinct row of an export (overlapping exports
    repeat rows exactly). Rows sharing an id but differing anywhere stay."""
    return distinct_rows(export)


@dataclass
class IngestOutcome:
    """Result of :func:`ingest_postings`.

    ``table`` is the stored cleaned table when the key held, or an empty
    frame with the same columns when it did not; ``violations`` lists the
    offending ids (empty when the key held).
    """

    ok: bool
    table: DataFrame
    violations: DataFrame


def ingest_postings(export: DataFrame, table_path: str, violations_path: str | None = None) -> IngestOutcome:
    """The whole load: check the key, remove malformed rows, store.

    The key is checked before anything is written. If any id is NULL or
    repeated, nothing is stored (the previous table stays as it was), the
    violations are written to ``violations_path`` when given, and the
    outcome carries them. Otherwise the cleaned rows replace the table.
    """
    violations = key_violations(export, KEY)
    broken = violations.limit(1).count() > 0
    if broken:
        if violations_path:
            violations = write_table(violations, violations_path)
        return IngestOutcome(False, export.select(*POSTING_COLUMNS).limit(0), violations)
    stored = store_cleaned(export.select(*POSTING_COLUMNS), table_path)
    return IngestOutcome(True, stored, violations.limit(0))


def with_post_month(cleaned: DataFrame) -> DataFrame:
    """Adds ``post_month``: the first day of the listing's month (NULL for a
    NULL date)."""
    return cleaned.withColumn("post_month", F.trunc(listing_day("date"), "month"))


def store_by_month(export: DataFrame, table_path: str) -> DataFrame:
    """Store the cleaned postings partitioned by ``post_month``, replacing the
    whole table.

    Monthly and yearly reports filtering on ``post_month`` then read only
    their folders. Rows are gathered by month into tasks of even size, so a
    small month is one file and a large one is written by many tasks.
    """
    rows = with_post_month(drop_malformed(export)).hint("rebalance", "post_month")
    return write_table(rows, table_path, partition_by=["post_month"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIGITS = "regexp_full_match(idx, '[0-9]+')"

LOAD_POSTINGS_SQL = f"SELECT {', '.join(POSTING_COLUMNS)} FROM job_postings"

KEY_VIOLATIONS_SQL = """SELECT data_job_id, count(*) AS row_count FROM job_postings
GROUP BY data_job_id HAVING data_job_id IS NULL OR count(*) > 1"""

DROP_MALFORMED_SQL = f"SELECT * FROM job_postings WHERE idx IS NULL OR {_DIGITS}"

MALFORMED_POSTINGS_SQL = f"SELECT * FROM job_postings WHERE idx IS NOT NULL AND NOT {_DIGITS}"

DEDUPE_POSTINGS_SQL = "SELECT DISTINCT * FROM job_postings"

INGEST_POSTINGS_SQL = f"""WITH broken AS (
  SELECT data_job_id FROM job_postings GROUP BY data_job_id HAVING data_job_id IS NULL OR count(*) > 1)
SELECT * FROM job_postings WHERE (idx IS NULL OR {_DIGITS}) AND NOT EXISTS (SELECT 1 FROM broken)"""

WRITE_POSTINGS_BY_MONTH_SQL = f"""SELECT *, CAST(date_trunc('month', CAST(strptime(left(date, 10), '%Y-%m-%d') AS DATE))
  AS DATE) AS post_month FROM job_postings WHERE idx IS NULL OR {_DIGITS}"""
