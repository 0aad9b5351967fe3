"""How long adverts stay up, and what they ask for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.functions.text import listing_day, quoted_items, without_via_prefix
from hirelens.plans import duckdb_sql as q

LONGEST_PAUSE_DAYS = 30
LEAST_SHARE_PERC, LEAST_SKILLS = 1, 3


def advert_lifetimes(jobs: DataFrame, longest_pause: int = LONGEST_PAUSE_DAYS) -> DataFrame:
    """One row for each run of days on which an advert was seen.

    An advert is an employer with an advert text. A day more than ``longest_pause`` days
    after the one before starts a new run. ``still_up`` tells whether the run's last day is at
    most that long before the latest day of all. Sightings are first reduced to one row for
    each advert and day, so an advert has at most as many rows as there are days.
    """
    seen = jobs.where("date is not null and description is not null").select(
        "company_name",
        F.sha2("description", 256).alias("description_sha256"),
        listing_day("date").alias("day"),
        without_via_prefix("via").alias("platform"),
    )
    advert = ["company_name", "description_sha256"]
    days = seen.groupBy(*advert, "day").agg(F.collect_set("platform").alias("platforms"))
    in_time = Window.partitionBy(*advert).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_time)) > longest_pause, F.lit(False)).cast("int")
    days = days.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_time))
    runs = days.groupBy(*advert, "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.size(F.array_distinct(F.flatten(F.collect_list("platforms")))).cast("bigint").alias("platforms"),
    )
    latest = seen.agg(F.max("day")).scalar()
    return runs.select(
        *advert,
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days_up"),
        "platforms",
        F.datediff("first_day", F.lag("last_day").over(Window.partitionBy(*advert).orderBy("run"))).alias("pause_days"),
        (F.datediff(latest, F.col("last_day")) <= longest_pause).alias("still_up"),
    )


def skill_bundles(jobs: DataFrame, least_perc: float = LEAST_SHARE_PERC, least_skills: int = LEAST_SKILLS) -> DataFrame:
    """Sets of ``least_skills`` or more skills that at least ``least_perc`` percent of all listings ask for together.

    ``lift`` is how many times more often they occur together than if each were asked for
    independently of the others. Frequent sets are grown from shared prefixes, which Spark
    spreads over tasks by their rarest skill; sets of any size are found.
    """
    skills = jobs.select(F.coalesce(F.array_distinct(quoted_items("description_tokens")), F.array().cast("array<string>")).alias("skills"))
    total = skills.count()
    if not total:
        return skills.select(F.array_sort("skills").alias("skills"), F.lit(0).cast("bigint").alias("postings"), F.lit(0.0).alias("share_perc"), F.lit(0.0).alias("lift"))
    # a hair below the limit, which is then checked in whole numbers
    sets = FPGrowth(itemsCol="skills", minSupport=least_perc / 100 * (1 - 1e-9)).fit(skills).freqItemsets
    sets = sets.where(F.col("freq") * 100 >= F.lit(least_perc) * total)
    # at most (mean length of a listing's skills) * 100 / least_perc single skills are frequent
    single = {r["items"][0]: r.freq / total for r in sets.where(F.size("items") == 1).collect()}
    shares = F.create_map(*(F.lit(x) for pair in single.items() for x in pair)) if single else F.lit(None).cast("map<string,double>")
    together = F.aggregate("skills", F.lit(1.0), lambda product, skill: product * shares[skill])
    bundles = sets.where(F.size("items") >= least_skills).select(F.array_sort("items").alias("skills"), F.col("freq").alias("postings"))
    return bundles.select(
        "skills", "postings", percent(F.col("postings"), F.lit(total)).alias("share_perc"), (F.col("postings") / total / together).alias("lift")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ADVERT_LIFETIMES_SQL = f"""WITH seen AS (
  SELECT company_name, sha256(description) AS description_sha256, {q.day()} AS day, {q.via_prefix_removed()} AS platform
  FROM (SELECT * FROM job_postings UNION ALL SELECT * EXCLUDE exported_at FROM posting_updates UNION ALL SELECT * FROM edited_reposts)
  WHERE (idx IS NULL OR regexp_full_match(idx, '[0-9]+')) AND date IS NOT NULL AND description IS NOT NULL),
days AS (SELECT DISTINCT company_name, description_sha256, day FROM seen),
gaps AS (SELECT *, day - lag(day) OVER w > {LONGEST_PAUSE_DAYS} AS starts FROM days WINDOW w AS (PARTITION BY company_name, description_sha256 ORDER BY day)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY company_name, description_sha256 ORDER BY day) AS run FROM gaps),
runs AS (SELECT n.company_name, n.description_sha256, run, min(n.day) AS first_day, max(n.day) AS last_day, count(DISTINCT platform) AS platforms
         FROM numbered n JOIN seen s ON n.company_name IS NOT DISTINCT FROM s.company_name
              AND n.description_sha256 = s.description_sha256 AND n.day = s.day GROUP BY ALL)
SELECT company_name, description_sha256, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days_up, platforms,
       CAST(first_day - lag(last_day) OVER (PARTITION BY company_name, description_sha256 ORDER BY run) AS INTEGER) AS pause_days,
       (SELECT max(day) FROM seen) - last_day <= {LONGEST_PAUSE_DAYS} AS still_up FROM runs"""
