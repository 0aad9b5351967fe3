"""Exact percentages, cents and currency text.

Percentages and means are rounded to two places with halves away from
zero. They are computed in decimal or integer arithmetic so that a value
sitting exactly on a half cent rounds the same way at any data size;
going through doubles would round some of them the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import col_of

AMOUNT = "decimal(34,12)"
CENTS = "decimal(24,2)"


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded to two places (halves away from zero),
    as a double; NULL when whole is 0 or NULL.

    Both sides are whole counts. The numerator is scaled in integer
    arithmetic and the division is done in decimal(20,0) / decimal(20,0),
    which Spark carries to 18 places, far below any half-cent boundary.
    """
    p, w = col_of(part), col_of(whole)
    ratio = (p * F.lit(100)).cast("decimal(20,0)") / w.cast("decimal(20,0)")
    return F.when(w != 0, F.round(ratio, 2).cast("double"))


def amount(text: Column | str) -> Column:
    """A plain decimal text as an exact amount; NULL from 10**22 on.

    Decimals after the twelfth are cut, not rounded, so the amount still rounds to the
    same cents.
    """
    return F.regexp_extract(col_of(text), r"^[0-9]+(\.[0-9]{1,12})?", 0).try_cast(AMOUNT)


def cents(value: Column) -> Column:
    """An amount rounded to cents, halves away from zero."""
    return F.round(value, 2).cast(CENTS)


def mean_cents(total: Column, count: Column) -> Column:
    """total / count rounded to cents; NULL when there is nothing to count.

    The quotient has 16 decimals. A mean of n amounts in hundredths is at least
    0.01 / n away from a half cent that it doesn't hit, so it is rounded the right way
    for any n up to 10**14.
    """
    return F.when(count > 0, cents(total.cast(AMOUNT) / count.cast("decimal(20,0)")))


def currency(cents: Column | str) -> Column:
    """'$', the amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(col_of(cents).cast(CENTS), 2))
