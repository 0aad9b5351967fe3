"""Tag lists: frequencies, per-row tag sets and Yes/No flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def item_occurrences(df: DataFrame, items: Column, item_name: str, keep: Column | None = None) -> DataFrame:
    """One row per array item (none for an empty or NULL array); ``keep``
    is a predicate on the item column, applied before any shuffle."""
    exploded = df.select(F.explode(items).alias(item_name))
    return exploded if keep is None else exploded.where(keep)


def item_frequency(df: DataFrame, items: Column, item_name: str, count_name: str, keep: Column | None = None) -> DataFrame:
    """Occurrences of every item, repeats within one array counted."""
    occ = item_occurrences(df, items, item_name, keep)
    return occ.groupBy(item_name).agg(F.count(F.lit(1)).alias(count_name))


def yes_no(tags: Column, tag: str) -> Column:
    """'Yes' if the array holds exactly ``tag``, else 'No'."""
    return F.when(F.array_contains(tags, F.lit(tag)), F.lit("Yes")).otherwise(F.lit("No"))


def flag_columns(tags: Column, named_tags: Sequence[tuple[str, str]]) -> list[Column]:
    """One Yes/No column per (column name, tag) pair."""
    return [yes_no(tags, tag).alias(name) for name, tag in named_tags]
