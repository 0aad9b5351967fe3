"""Reading listing exports, the update feed and the rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schema import POSTING_COLUMNS, POSTINGS_SCHEMA, UPDATES_SCHEMA

POSTINGS = "job_postings"
UPDATES = "posting_updates"
EDITED_REPOSTS = "edited_reposts"
TITLE_RULES = "title_rules"
SCHEDULE_GROUPS = "schedule_groups"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listing export, bound to the fixed 28-column layout."""
    return conform_postings(read_table(spark, tables_dir, POSTINGS))


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update feed: the 28 listing columns plus ``exported_at``."""
    raw = read_table(spark, tables_dir, UPDATES)
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in UPDATES_SCHEMA.fields])


def read_title_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TITLE_RULES)


def read_schedule_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCHEDULE_GROUPS)


def conform_postings(df: DataFrame) -> DataFrame:
    """Bind a stored export to the fixed layout by position.

    Raises if the table does not have exactly 28 columns. Column names are
    taken from the fixed layout, types are cast to it (bigint id, text
    elsewhere); the cast of the id is ANSI, so a non-numeric id fails.
    """
    if len(df.columns) != len(POSTING_COLUMNS):
        raise ValueError(
            f"a listing export has {len(POSTING_COLUMNS)} columns, this one has {len(df.columns)}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, POSTINGS_SCHEMA.fields)
        ]
    )


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export (a file or a folder of files) into the fixed layout.

    Columns bind by position and the header is skipped. Quoted fields may
    hold line breaks and doubled quotes. An unquoted empty field is NULL while
    a quoted empty field ("") stays an empty string. A record that does not
    fit the layout (too few or too many fields, or a non-numeric id) fails
    the read. Multi-line records cannot be split, so each file is read by
    one task: export into many files and convert to Parquet once.
    """
    return (
        spark.read.schema(POSTINGS_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("enforceSchema", True)
        .csv(path)
    )
