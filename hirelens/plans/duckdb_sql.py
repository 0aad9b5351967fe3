"""Building blocks for the reference SQL kept beside each report.

Every report that has a fixed answer carries a ``*_SQL`` constant: the
same question written independently in DuckDB's dialect over views named
after the tables (``job_postings``, ``posting_updates``, ``title_rules``,
``schedule_groups``). The tests run both and compare the rows. These
helpers spell out, once, the DuckDB forms of the shared expressions.
Rounding is done in integer arithmetic, as in the Spark code, so both sides
agree at half-cent boundaries.
"""

from __future__ import annotations

CLEANED = (
    "cleaned AS (SELECT * FROM job_postings "
    "WHERE idx IS NULL OR regexp_full_match(idx, '[0-9]+'))"
)

PIECE_RE = r"""'"[^"]*"|[^,\[\]\s][^,\[\]]*'"""
QUOTED_RE = r"""'''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'"""


def pct(n: str, d: str) -> str:
    """round(100 * n / d, 2), halves away from zero, as DOUBLE; NULL if d = 0."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"sign({n}) * ((20000 * abs({n}) + ({d})) // (2 * ({d}))) / 100.0::DOUBLE END)"
    )


def title_case(e: str) -> str:
    return (
        rf"array_to_string(list_transform(regexp_extract_all({e}, '[\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+'), "
        "lambda x: upper(x[1]) || lower(x[2:])), '')"
    )


def pieces(e: str) -> str:
    """Items of a list text read as an array literal (quotes kept)."""
    return (
        f"list_filter(list_transform(regexp_extract_all({e}, {PIECE_RE}), "
        r"""lambda p: regexp_replace(p, '^[\s"]+|[\s"]+$', '', 'g')), lambda p: length(p) > 0)"""
    )


def tags(e: str) -> str:
    """Pieces with single quotes trimmed from both ends."""
    return f"list_transform({pieces(e)}, lambda p: trim(p, ''''))"


def quoted(e: str) -> str:
    """Quoted strings of a list text without their outer quotes."""
    return f"list_transform(regexp_extract_all({e}, {QUOTED_RE}), lambda q: q[2:-2])"


def day(e: str = "date") -> str:
    return f"CAST(strptime(left({e}, 10), '%Y-%m-%d') AS DATE)"


def via_prefix_removed(e: str = "via") -> str:
    return f"(CASE WHEN starts_with({e}, 'via ') THEN {e}[5:] ELSE {e} END)"


def cents_of_units(u: str, scale: int) -> str:
    """Whole units of 10**-scale rounded to cents (half up), DECIMAL(18,2)."""
    unit = 10**scale
    return f"(((200 * ({u})::HUGEINT + {unit}) // {2 * unit})::DECIMAL(38,0) / 100)::DECIMAL(18,2)"


def cents_of_quartile(q: str, scale: int) -> str:
    """An interpolated quartile of whole units (a multiple of 0.25) in cents."""
    unit = 10**scale
    return (
        f"(((200 * round(({q}) * 4)::HUGEINT + {4 * unit}) // {8 * unit})::DECIMAL(38,0) / 100)::DECIMAL(18,2)"
    )


def cents_of_mean(total: str, n: str, scale: int) -> str:
    unit = 10**scale
    return (
        f"(((200 * ({total})::HUGEINT + ({n}) * {unit}) // (2 * ({n}) * {unit}))::DECIMAL(38,0) / 100)"
        "::DECIMAL(18,2)"
    )


def money(e: str) -> str:
    return f"('$' || format('{{:,.2f}}', ({e})::DECIMAL(18,2)))"


def pay_stats(rows_cte: str, label: str, prefix: str, scale: int, text_max: bool = False) -> str:
    """Count, min, mean, quartiles, mode and max per ``k`` of a CTE named
    ``pay_rows`` with columns k (label), u (whole units) and m (max source)."""
    maximum = "max(m)::BIGINT" if text_max else "max(u)"
    parts = {
        "min": cents_of_units("mn", scale),
        "avg": cents_of_mean("sm", "n", scale),
        "25_perc": cents_of_quartile("q[1]", scale),
        "median": cents_of_quartile("q[2]", scale),
        "75_perc": cents_of_quartile("q[3]", scale),
        "mode": cents_of_units("md", scale),
        "max": cents_of_units("mx", scale),
    }
    shown = ",\n  ".join(f"{money(expr)} AS {prefix}_{name}" for name, expr in parts.items())
    return f"""WITH {CLEANED},
pay_rows AS ({rows_cte}),
stats AS (SELECT k, count(*) AS n, min(u) AS mn, sum(u) AS sm,
                 quantile_cont(u, [0.25, 0.5, 0.75]) AS q, {maximum} AS mx
          FROM pay_rows GROUP BY k),
value_counts AS (SELECT k, u, count(*) AS c FROM pay_rows GROUP BY k, u),
modes AS (SELECT k, arg_max(u, {{'c': c, 'v': -u}}) AS md FROM value_counts GROUP BY k)
SELECT {label} AS {prefix}_rate_schedule_type, n AS number_of_jobs,
  {shown}
FROM stats JOIN modes ON stats.k IS NOT DISTINCT FROM modes.k"""


def whole_word_match(text: str, pattern: str) -> str:
    """``pattern`` found in ``text`` with no letter or digit right before or after."""
    return (
        rf"regexp_matches(' ' || {text} || ' ', '[^\p{{L}}\p{{Nd}}]' || regexp_escape({pattern}) || "
        rf"'[^\p{{L}}\p{{Nd}}]')"
    )
