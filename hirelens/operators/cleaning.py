"""Key checks, the malformed-row split and exact de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import is_digits


def key_violations(df: DataFrame, key: str = "data_job_id") -> DataFrame:
    """Key values that are NULL or carried by two or more rows, with the
    number of rows carrying each. Empty when the key holds.

    One aggregation with map-side partial counts, so a hot key costs one
    partial row per task before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def well_formed_position(idx: str = "idx"):
    """Rows whose result position is NULL or ASCII digits only."""
    return F.col(idx).isNull() | is_digits(idx)


def drop_malformed(df: DataFrame, idx: str = "idx") -> DataFrame:
    """Keep rows whose ``idx`` is NULL or one or more ASCII digits.

    Signs, points, spaces, letters, a trailing line break and the empty
    string all mark a malformed row. A narrow filter: no shuffle.
    """
    return df.where(well_formed_position(idx))


def malformed_rows(df: DataFrame, idx: str = "idx") -> DataFrame:
    """The complement of :func:`drop_malformed`: rows it removes."""
    return df.where(F.col(idx).isNotNull() & ~is_digits(idx))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct row (all columns equal, NULL equal to NULL).

    Duplicates within a task are dropped before the shuffle.
    """
    return df.distinct()
