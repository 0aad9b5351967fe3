"""Column expressions shared by the jobs."""

from hirelens.functions.numbers import amount, cents, currency, mean_cents, percent
from hirelens.functions.text import (
    is_digits,
    is_plain_decimal,
    list_pieces,
    list_tags,
    listing_day,
    quoted_items,
    strip_spaces,
    title_case,
    unquote,
    without_via_chars,
    without_via_prefix,
)

__all__ = [
    "amount",
    "cents",
    "currency",
    "is_digits",
    "is_plain_decimal",
    "list_pieces",
    "list_tags",
    "listing_day",
    "mean_cents",
    "percent",
    "quoted_items",
    "strip_spaces",
    "title_case",
    "unquote",
    "without_via_chars",
    "without_via_prefix",
]
