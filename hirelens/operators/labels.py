"""Rule-based labelling: ordered (label, match kind, pattern) rules.

Rules meet texts in joins: every distinct text is indexed by its substrings of up to
``KEY_CHARS`` characters at every position, each rule by the first ``KEY_CHARS``
characters of its pattern, and every (text, position, rule) candidate of the
equi-join is verified at its position. The rule table may have any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import title_case

# Length of the substring keys that join texts to "contains" patterns.
KEY_CHARS = 3


def labelled_counts(df: DataFrame, text: str, label: Column, label_name: str, count_name: str) -> DataFrame:
    """Rows per label, labelling each distinct text once.

    Counts per stored text first (partial counts before the shuffle), then
    labels the distinct texts and adds their counts up per label, so the
    label is made once per distinct text instead of once per row.
    """
    per_text = df.groupBy(text).agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy(label.alias(label_name)).agg(F.sum("_n").cast("bigint").alias(count_name))


def _starts(length: Column, k: int) -> Column:
    """Start positions 1 .. length - k + 1 of k-character substrings (none
    when the text is shorter than k)."""
    return F.when(length >= k, F.sequence(F.lit(1), length - k + 1)).otherwise(F.array().cast("array<int>"))


def _keyed_start(k: int):
    """(k, start) for one start position; a one-argument function, since
    Spark reads a second argument as the element's index."""
    return lambda pos: F.struct(F.lit(k).alias("k"), pos.alias("pos"))


_ALNUM = r"^[\p{L}\p{Nd}]$"


def rule_hits(texts: DataFrame, text: str, rules: DataFrame, case_blind: bool = False) -> DataFrame:
    """(text, least rule order of a rule matching it) for the distinct
    non-NULL texts of ``texts`` that some rule matches, computed with joins.

    ``case_blind=False`` matches the text as stored: ``contains`` is a plain
    substring test, so ``iv`` matches inside ``Quantitative``.
    ``case_blind=True`` lower-cases the text first and matches ``contains``
    patterns as whole words (no letter or digit right before or after).

    Rules are first reduced to the least order per (kind, pattern). "equals" rules join on the whole text;
    "contains" rules join on their first ``KEY_CHARS`` characters (fewer for
    a shorter pattern) against the text's substrings at every position,
    then the pattern is compared at that position, so every occurrence is
    found once per start and no text meets a rule it shares no key with.
    """
    probe = F.lower(F.col(text)) if case_blind else F.col(text)
    docs = texts.where(F.col(text).isNotNull()).select(F.col(text).alias("_t"), probe.alias("_p")).distinct()
    kinds = rules.where(F.col("pattern").isNotNull()).groupBy("match_kind", "pattern").agg(
        F.min("rule_order").alias("_order")
    )
    unknown = kinds.where(~F.col("match_kind").isin("contains", "equals")).select("match_kind").limit(1).collect()
    if unknown:
        raise ValueError(f"unknown match kind {unknown[0].match_kind!r}")

    equal_hits = docs.join(
        kinds.where(F.col("match_kind") == "equals").select(F.col("pattern").alias("_p"), "_order"), "_p"
    ).select("_t", "_order")

    contains = kinds.where(F.col("match_kind") == "contains").select(
        "pattern",
        "_order",
        F.least(F.length("pattern"), F.lit(KEY_CHARS)).alias("_k"),
        F.substring("pattern", 1, KEY_CHARS).alias("_key"),
    )
    n = F.length("_p")
    starts = [_starts(n, k) for k in range(KEY_CHARS + 1)]
    empty = kinds.where((F.col("match_kind") == "contains") & (F.col("pattern") == "")).limit(1).collect()
    if not empty:
        starts[0] = F.array().cast("array<int>")
    elif not case_blind:
        starts[0] = F.array(F.lit(1))  # an empty pattern is in every text; one start suffices
    else:
        starts[0] = F.sequence(F.lit(1), n + 1)  # every gap between characters, both ends included
    keyed = docs.select(
        "_t",
        "_p",
        F.explode(
            F.flatten(
                F.array(
                    *[F.transform(at, _keyed_start(k)) for k, at in enumerate(starts)]
                )
            )
        ).alias("_at"),
    ).select("_t", "_p", F.col("_at.k").alias("_k"), F.col("_at.pos").alias("_pos"))
    keyed = keyed.withColumn("_key", F.expr("substring(_p, _pos, _k)"))
    candidates = keyed.join(contains, ["_k", "_key"])
    width = F.length("pattern")
    here = F.expr("substring(_p, _pos, length(pattern))") == F.col("pattern")
    if case_blind:
        before = F.expr("substring(_p, _pos - 1, 1)")
        after = F.expr("substring(_p, _pos + length(pattern), 1)")
        # whole words: no letter or digit right before or after the pattern
        bounded = (
            ((F.col("_pos") == 1) | ~before.rlike(_ALNUM))
            & ((F.col("_pos") + width > n) | ~after.rlike(_ALNUM))
        )
        here = here & bounded
    contain_hits = candidates.where(here).select("_t", "_order")
    return (
        equal_hits.unionByName(contain_hits)
        .groupBy("_t")
        .agg(F.min("_order").alias("_order"))
        .select(F.col("_t").alias(text), F.col("_order").alias("rule_order"))
    )


def with_rule_labels(df: DataFrame, text: str, rules: DataFrame, out: str, case_blind: bool = False) -> DataFrame:
    """``df`` with column ``out``: the label of the first rule order that matches
    ``text`` (see :func:`rule_hits`); unmatched text in title case; NULL stays NULL.

    Call it on per-text counts, so each text is labelled once.
    """
    labels = rules.groupBy("rule_order").agg(F.min("label").alias("_label"))
    hits = rule_hits(df.select(text), text, rules, case_blind).join(labels, "rule_order").select(
        F.col(text).alias("_lt"), "_label"
    )
    joined = df.join(hits, df[text] == hits["_lt"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_label"), title_case(df[text]))).drop("_lt", "_label")
