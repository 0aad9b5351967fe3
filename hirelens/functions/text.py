"""Column expressions over the export's text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (or, for the array lambdas, in the JVM) with no Python
evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string anchors: in Java regex `$` also matches before a final line
# break, which would let "12\n" pass as digits.
DIGITS_RE = r"\A[0-9]+\z"
DECIMAL_RE = r"\A[0-9]+(\.[0-9]+)?\z"

# A list written as a Python literal, read the way the original SQL did
# (as an array literal): pieces run between commas and square brackets,
# a double-quoted piece stays whole, single quotes are plain characters.
PIECE_RE = r'"[^"]*"|[^,\[\]\s][^,\[\]]*'
PIECE_EDGE_RE = r'\A[\s"]+|[\s"]+\z'

# The same list read as quoted strings: each single- or double-quoted item,
# a backslash escaping the next character, so commas inside quotes stay.
QUOTED_ITEM_RE = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""

# Title case: maximal runs of letters and digits, and the runs between them.
WORD_RUN_RE = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"

_REST = 1 << 30


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col_of(c).rlike(DIGITS_RE)


def is_plain_decimal(c: Column | str) -> Column:
    """True for ASCII digits optionally followed by a point and more digits."""
    return col_of(c).rlike(DECIMAL_RE)


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every run of letters and digits.

    The rest of each run is lower-cased and other characters are left as they
    are, so ``acme.IO o'neil 3M`` becomes ``Acme.Io O'Neil 3m``. Spark's
    ``initcap`` only starts words after spaces, hence the split. NULL stays
    NULL.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(WORD_RUN_RE), 0)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, _REST)))
    )
    return F.array_join(cased, "")


def list_pieces(c: Column | str) -> Column:
    """Items of a list text read as an array literal, quotes kept.

    ``['sql', 'excel']`` gives ``'sql'`` and ``'excel'`` with their single
    quotes; white space and double quotes around each piece are trimmed and
    empty pieces dropped. ``[]`` gives an empty array, NULL gives NULL.
    """
    pieces = F.regexp_extract_all(col_of(c), F.lit(PIECE_RE), 0)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, PIECE_EDGE_RE, ""))
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def unquote(items: Column) -> Column:
    """Trim single quotes from both ends of every item of an array."""
    return F.transform(items, lambda p: F.btrim(p, F.lit("'")))


def list_tags(c: Column | str) -> Column:
    """Pieces of a list text with their single quotes trimmed (tag lists)."""
    return unquote(list_pieces(c))


def quoted_items(c: Column | str) -> Column:
    """Each quoted string of a list text without its outer quotes.

    Commas inside quotes do not split, so ``['x, y']`` is one item.
    ``[]`` gives an empty array, NULL gives NULL.
    """
    found = F.regexp_extract_all(col_of(c), F.lit(QUOTED_ITEM_RE), 0)
    return F.transform(found, lambda q: F.substring(q, 2, F.length(q) - 2))


def listing_day(c: Column | str = "date") -> Column:
    """The calendar date written as YYYY-MM-DD at the start of the text.

    Any time of day after it is ignored; a text that does not start with a
    valid date raises (ANSI mode), NULL stays NULL.
    """
    return F.to_date(F.substring(col_of(c), 1, 10), "yyyy-MM-dd")


def without_via_prefix(c: Column | str = "via") -> Column:
    """Remove one leading ``via `` (lower case, one space) where present."""
    return F.regexp_replace(col_of(c), r"\Avia ", "")


def without_via_chars(c: Column | str = "via") -> Column:
    """Strip every leading ``v``, ``i``, ``a`` and space, as the original
    report did; ``via iWorkly`` shows ``Workly``."""
    return F.ltrim(col_of(c), F.lit("via "))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only."""
    return F.btrim(col_of(c), F.lit(" "))
