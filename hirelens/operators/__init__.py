"""Table-level building blocks that take column names."""

from hirelens.operators.calendar import (
    calendar,
    change_from_previous,
    daily_counts,
    filled_daily_counts,
    missing_days,
    month_range,
)
from hirelens.operators.cleaning import distinct_rows, drop_malformed, key_violations, malformed_rows
from hirelens.operators.components import connected_components
from hirelens.operators.distribution import amount_counts, distribution
from hirelens.operators.labels import labelled_counts, rule_hits, with_rule_labels
from hirelens.operators.ranking import count_by, ordered_top, rank_by_value, top_counts, with_group_total
from hirelens.operators.tags import flag_columns, item_frequency, item_occurrences, yes_no
from hirelens.operators.upsert import newest_versions

__all__ = [
    "amount_counts",
    "calendar",
    "change_from_previous",
    "connected_components",
    "count_by",
    "daily_counts",
    "distinct_rows",
    "distribution",
    "drop_malformed",
    "filled_daily_counts",
    "flag_columns",
    "item_frequency",
    "item_occurrences",
    "key_violations",
    "labelled_counts",
    "malformed_rows",
    "missing_days",
    "month_range",
    "newest_versions",
    "ordered_top",
    "rank_by_value",
    "rule_hits",
    "with_rule_labels",
    "top_counts",
    "with_group_total",
    "yes_no",
]
