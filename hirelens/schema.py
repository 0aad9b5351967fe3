"""The fixed layout of a listing export and of the update feed."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# The 28 export columns, in export order. Only the id is typed; everything
# else arrives as text and each report casts what it reads.
POSTING_COLUMNS: tuple[str, ...] = (
    "data_job_id",
    "idx",
    "title",
    "company_name",
    "job_location",
    "via",
    "description",
    "extensions",
    "job_id",
    "thumbnail",
    "posted_at",
    "schedule_type",
    "work_from_home",
    "salary",
    "search_term",
    "date",
    "time",
    "search_location",
    "commute_time",
    "salary_pay",
    "salary_rate",
    "salary_avg",
    "salary_min",
    "salary_max",
    "salary_hourly",
    "salary_yearly",
    "salary_standardized",
    "description_tokens",
)

TEXT_COLUMNS: tuple[str, ...] = POSTING_COLUMNS[1:]

POSTINGS_SCHEMA = StructType(
    [StructField("data_job_id", LongType(), True)]
    + [StructField(name, StringType(), True) for name in TEXT_COLUMNS]
)

UPDATES_SCHEMA = StructType(
    POSTINGS_SCHEMA.fields + [StructField("exported_at", TimestampNTZType(), True)]
)
