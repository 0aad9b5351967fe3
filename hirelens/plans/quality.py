"""Export quality: missing values, re-posted adverts, tag inventory and
employer name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelens.functions.numbers import percent
from hirelens.functions.text import quoted_items, without_via_prefix
from hirelens.plans import duckdb_sql as q
from hirelens.plans.reports import description_digest
from hirelens.schema import POSTING_COLUMNS


def column_null_profile(export: DataFrame) -> DataFrame:
    """Per column of a raw export: NULL rows, empty-text rows, all rows and
    the NULL percentage. One scan and one aggregate row, unpivoted."""
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(export.schema.fields):
        c = F.col(f"`{field.name}`")
        measures.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        empty = F.count_if(c == F.lit("")) if isinstance(field.dataType, StringType) else F.lit(0).cast("bigint")
        measures.append(empty.alias(f"_e{i}"))
    totals = export.agg(*measures)
    entries = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_e{i}").alias("empty_count"),
            )
            for i, field in enumerate(export.schema.fields)
        ]
    )
    rows = totals.select(F.col("_rows").alias("row_count"), F.inline(entries))
    return rows.select(
        "column_name",
        "null_count",
        "empty_count",
        "row_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_perc"),
    )


def duplicate_advert_groups(jobs: DataFrame) -> DataFrame:
    """Every group of two or more listings with the same company and advert
    text (compared exactly, through the text's SHA-256), with its size and
    id range. No limit."""
    groups = jobs.groupBy("company_name", description_digest().alias("description_sha256")).agg(
        F.count(F.lit(1)).alias("same_post_count"),
        F.min("data_job_id").alias("min_job_id"),
        F.max("data_job_id").alias("max_job_id"),
    )
    return groups.where(F.col("same_post_count") >= 2)


def extension_tag_frequency(jobs: DataFrame) -> DataFrame:
    """Every tag of the tag lists (quoted strings): all its occurrences and
    the number of listings carrying it.

    Each row contributes its distinct tags once, with the tag's count
    within the row, so one explode and one aggregation give both figures.
    """
    tags = quoted_items("extensions")
    per_row = jobs.select(tags.alias("_tags")).select(
        "_tags", F.explode(F.array_distinct("_tags")).alias("tag")
    )
    in_row = F.size(F.filter("_tags", lambda t: t == F.col("tag")))
    return per_row.groupBy("tag").agg(
        F.sum(in_row).cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posting_count")
    )


def normalized_company(c: str = "company_name"):
    """Company name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"\A\s+|\s+\z", ""))


def company_name_variants(export: DataFrame) -> DataFrame:
    """Employers written several ways that differ only in case or
    surrounding white space, with their spellings and listing count.

    Counts per stored spelling first, so the second grouping collects at
    most one entry per distinct spelling.
    """
    spellings = export.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = spellings.withColumn("normalized_name", normalized_company()).where(F.length("normalized_name") > 0)
    grouped = keyed.groupBy("normalized_name").agg(
        F.sort_array(F.collect_list("company_name")).alias("spellings"),
        F.count(F.lit(1)).alias("spelling_count"),
        F.sum("_n").cast("bigint").alias("posting_count"),
    )
    return grouped.where(F.col("spelling_count") >= 2)


def platform_overlap(jobs: DataFrame) -> DataFrame:
    """Per ordered pair of job boards ('via ' removed) with a common advert: the
    first board's adverts, those also on the other, and their share.

    An advert is a distinct (company, text). Adverts are counted by the set of
    boards that carry them, so pairs are made once per distinct set.
    """
    advert = F.sha2(F.to_json(F.struct("company_name", "description")), 256)
    listed = jobs.where(F.col("via").isNotNull() & F.col("description").isNotNull())
    boards = listed.groupBy(advert.alias("advert")).agg(F.array_sort(F.collect_set(without_via_prefix("via"))).alias("boards"))
    sets = boards.groupBy("boards").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("boards", "n", F.explode("boards").alias("platform")).select(
        "platform", F.explode("boards").alias("other_platform"), "n"
    )
    counts = pairs.groupBy("platform", "other_platform").agg(F.sum("n").alias("shared_adverts"))
    own = counts.where("platform = other_platform").select("platform", F.col("shared_adverts").alias("adverts"))
    shared = counts.where("platform != other_platform").join(own, "platform")
    share = percent(F.col("shared_adverts"), F.col("adverts"))
    return shared.select("platform", "other_platform", "adverts", "shared_adverts", share.alias("shared_perc"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _profile_sql(columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        empty = f"count(*) FILTER (WHERE \"{name}\" = '')" if is_text else "0::BIGINT"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count, "
            f"{empty} AS empty_count, count(*) AS row_count FROM job_postings"
        )
    union = "\nUNION ALL ".join(parts)
    return f"""WITH p AS ({union})
SELECT column_name, null_count, empty_count, row_count, {q.pct('null_count', 'row_count')} AS null_perc FROM p"""


def column_profile_sql() -> str:
    return _profile_sql([(c, c != "data_job_id") for c in POSTING_COLUMNS])


COLUMN_NULL_PROFILE_SQL = column_profile_sql()

DUPLICATE_ADVERT_GROUPS_SQL = f"""WITH {q.CLEANED}
SELECT company_name, sha256(description) AS description_sha256, count(*) AS same_post_count,
       min(data_job_id) AS min_job_id, max(data_job_id) AS max_job_id
FROM cleaned GROUP BY company_name, description HAVING count(*) >= 2"""

EXTENSION_TAG_FREQUENCY_SQL = f"""WITH {q.CLEANED},
r AS (SELECT row_number() OVER () AS rid, {q.quoted('extensions')} AS tags FROM cleaned),
t AS (SELECT rid, unnest(tags) AS tag FROM r)
SELECT tag, count(*) AS occurrences, count(DISTINCT rid) AS posting_count FROM t GROUP BY tag"""

COMPANY_NAME_VARIANTS_SQL = r"""WITH n AS (
  SELECT company_name, lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g')) AS normalized_name
  FROM job_postings WHERE company_name IS NOT NULL)
SELECT normalized_name, list_sort(list(DISTINCT company_name)) AS spellings,
       count(DISTINCT company_name) AS spelling_count, count(*) AS posting_count
FROM n WHERE length(normalized_name) > 0 GROUP BY normalized_name HAVING count(DISTINCT company_name) >= 2"""

PLATFORM_OVERLAP_SQL = f"""WITH {q.CLEANED},
a AS (SELECT DISTINCT {q.via_prefix_removed()} AS platform, company_name, description FROM cleaned
      WHERE via IS NOT NULL AND description IS NOT NULL),
n AS (SELECT platform, count(*) AS adverts FROM a GROUP BY platform),
s AS (SELECT a.platform, b.platform AS other_platform, count(*) AS shared_adverts FROM a JOIN a AS b
      ON a.description = b.description AND a.company_name IS NOT DISTINCT FROM b.company_name
      AND a.platform <> b.platform GROUP BY 1, 2)
SELECT platform, other_platform, adverts, shared_adverts, {q.pct('shared_adverts', 'adverts')} AS shared_perc
FROM s JOIN n USING (platform)"""
