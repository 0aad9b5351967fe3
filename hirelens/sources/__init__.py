"""Sources (exports, update feed, rule tables) and the Parquet sink."""
from hirelens.sources.tables import (
    conform_postings,
    read_export_csv,
    read_postings,
    read_schedule_groups,
    read_title_rules,
    read_updates,
    table_path,
)

__all__ = [
    "conform_postings",
    "read_export_csv",
    "read_postings",
    "read_schedule_groups",
    "read_title_rules",
    "read_updates",
    "table_path",
]
