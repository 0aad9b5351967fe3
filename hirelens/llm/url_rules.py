"""Allow and block lists for web addresses.

Every address is expanded into the host-suffix and path-prefix expressions that
a rule could name, each expression is hashed, and rules are found by an equi-join
on the first hex digits of the hash. The full digest then confirms a match, and
the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_DIGITS = 8
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict, host and path prefix of the lists applied to crawled pages.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], default: str = DEFAULT_VERDICT) -> DataFrame:
    """The columns `keep` of every row, with host, path, rule and verdict of its `url`.

    `rules` has verdict, host and path. A rule fits its host and all subdomains if
    the address's path starts with the rule's. The longest fitting rule wins; of
    two that are equally long, `block`. Without one, rule is null and the verdict
    is `default`. Null addresses and those without `://` have an empty host and
    path, and an empty host fits no rule. Repeated rows are judged one by one.
    """
    rules = rules.select("verdict", "host", "path").dropna()
    text = F.concat("host", "path")
    # one entry for each (labels in host, characters in path) that rules have
    shapes = [tuple(r) for r in rules.select(F.size(F.split("host", "\\.")), F.length("path")).distinct().collect()]
    named = rules.select(
        F.sha2(text, 256).alias("rule_digest"),
        F.substring(F.sha2(text, 256), 1, SHORT_DIGITS).alias("short"),
        F.struct(F.length(text).alias("length"), F.col("verdict"), text.alias("rule")).alias("fits"),
    )
    rows = pages.select(
        *keep,
        F.monotonically_increasing_id().alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    labels = F.split("host", "\\.")
    expressions = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= m) & (F.col("host") != ""),
            F.sha2(F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)), 256),
        )
        for n, m in shapes
    ]
    digests = F.filter(F.array(*expressions), lambda d: d.isNotNull()) if shapes else F.array().cast("array<string>")
    expanded = rows.withColumn("digest", F.explode_outer(digests))
    found = expanded.join(named, F.substring("digest", 1, SHORT_DIGITS) == F.col("short"), "left")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("fits"))
    judged = found.groupBy("row").agg(
        *(F.first(c).alias(c) for c in [*keep, "host", "path"]), F.max(confirmed).alias("fits")
    )
    return judged.select(
        *keep, "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every crawled page under PAGE_RULES."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"), rules, ["page_id"])
