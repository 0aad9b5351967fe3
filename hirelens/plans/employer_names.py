"""Employers whose names differ by a misspelling or a sign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of at least so many characters match at a distance of at most so much; the shorter name of a pair counts.
ALLOWED = {5: 1, 10: 2}
MOST = max(ALLOWED.values())


def _name() -> Column:
    """The employer's name in lower case, without white space at its ends."""
    return F.lower(F.regexp_replace("company_name", r"(?U)\A\s+|\s+\z", ""))


def _allowed(length: Column) -> Column:
    """The distance at which a name of this length may match a longer one; 0 if at none."""
    return F.coalesce(*(F.when(length >= least, F.lit(most)) for least, most in sorted(ALLOWED.items(), reverse=True)), F.lit(0))


def _pieces(length: str, allowed: str) -> str:
    """The places of the ``allowed + 1`` pieces of a name, as SQL: an array of (piece, from, size)."""
    start = lambda k: f"cast(floor({length} * ({k}) / ({allowed} + 1)) as int)"
    return f"transform(sequence(0, {allowed}), k -> named_struct('piece', k, 'start', {start('k')}, 'size', {start('k + 1')} - {start('k')}))"


def employer_name_matches(jobs: DataFrame) -> DataFrame:
    """Pairs of names at a small edit distance, with the listings of each; no such pair is missing.

    If at most d characters differ, then one of d + 1 pieces of the shorter name occurs
    unchanged in the longer one, at most d places away. Names meet in an equi-join on such
    pieces, and the distance of each pair that meets is then computed once. Listings are counted
    for each name first, so that a large employer is one row.
    """
    names = jobs.select(_name().alias("name")).where("name != ''").groupBy("name").agg(F.count("*").alias("postings"))
    names = names.withColumn("length", F.length("name")).where(F.col("length") >= min(ALLOWED))
    short = names.withColumn("allowed", _allowed(F.col("length")))
    short = short.select("name", "length", "allowed", F.expr(f"inline({_pieces('length', 'allowed')})"))
    short = short.select(F.col("name").alias("short"), "length", "allowed", "piece", F.expr("substring(name, start + 1, size)").alias("text"))
    # the longer name looks for pieces of all names that are shorter by at most the allowed distance
    long = names.select(F.col("name").alias("long"), F.explode(F.sequence(F.col("length") - MOST, "length")).alias("length"), F.col("length").alias("own"))
    long = long.withColumn("allowed", _allowed(F.col("length"))).where("allowed > 0 and own - length <= allowed")
    long = long.select("long", "own", "length", "allowed", F.expr(f"inline({_pieces('length', 'allowed')})"))
    places = F.sequence(F.greatest(F.lit(0), F.col("start") - F.col("allowed")), F.least(F.col("own") - F.col("size"), F.col("start") + F.col("allowed")))
    long = long.select("long", "length", "piece", "size", F.explode(places).alias("at"))
    long = long.select("long", "length", "piece", F.expr("substring(long, at + 1, size)").alias("text")).distinct()
    pairs = short.join(long, ["length", "piece", "text"]).where("short != long")
    pairs = pairs.select(F.least("short", "long").alias("name_a"), F.greatest("short", "long").alias("name_b"), "allowed").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= F.col("allowed"))
    count = lambda side: names.select(F.col("name").alias(f"name_{side}"), F.col("postings").alias(f"postings_{side}"))
    found = pairs.join(count("a"), "name_a").join(count("b"), "name_b")
    return found.select("name_a", "name_b", "distance", "postings_a", "postings_b")
