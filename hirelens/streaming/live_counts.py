"""Report counts that follow the update feed, each listing counted once by its newest version.

Each micro-batch is stored as it arrives. For the listings in it, the newest versions before
and after the batch are found among all stored rows: the old ones are taken out of the
last published counts and the new ones are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import without_via_prefix
from hirelens.operators.cleaning import well_formed_position
from hirelens.operators.versions import newest_rows, with_places
from hirelens.plans.history import NEWEST_LISTINGS_CTES, posting_day
from hirelens.plans.updates import KEY, TIE_ORDER, VERSION_ORDER
from hirelens.schema import UPDATES_SCHEMA
from hirelens.sources.store import add_version, complete_versions, newest_version
from hirelens.streaming.updates import publisher, run_to_end

GROUPS = ["platform", "month_start"]
COUNTS = ["listings", "remote_listings", "paid_listings"]
COUNTS_SCHEMA = "platform string, month_start date, listings long, remote_listings long, paid_listings long"


def count_newest(rows: DataFrame, sign: int) -> DataFrame:
    """What the newest versions among ``rows`` with places add to the counts, times ``sign``."""
    newest = newest_rows(rows, [KEY], VERSION_ORDER, TIE_ORDER, ["via", "date", "work_from_home", "salary_standardized"])
    groups = newest.groupBy(without_via_prefix("via").alias("platform"), F.trunc(posting_day(), "month").alias("month_start"))
    counts = F.count("*"), F.count_if(F.col("work_from_home") == "True"), F.count("salary_standardized")
    return groups.agg(*[(sign * n).alias(c) for n, c in zip(counts, COUNTS, strict=True)])


def stream_report_counts(spark: SparkSession, listings: DataFrame, table_path: str) -> DataFrame:
    """Listings, remote and paid ones per job board and month, after all of the stream ``listings``.

    ``listings`` are export rows (without an export time) and update rows in any order. Each
    id counts by its newest version; ties fall as in the history of listings. NULL boards and months are
    groups of their own. Rows, progress and counts are kept at ``table_path``: a later run goes on
    from there, and a batch that is run again after a crash counts once.
    """
    seen, path = f"{table_path}/listings", f"{table_path}/listing_counts"
    publish = publisher(path)

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_version(batch, seen, batch_id)
        folders = complete_versions(session, seen)
        read = lambda *numbers: with_places(session.read.schema(UPDATES_SCHEMA).parquet(*[folders[n] for n in numbers]))
        new, earlier = read(batch_id), sorted(n for n in folders if n < batch_id)
        counts = newest_version(session, path, COUNTS_SCHEMA)
        if earlier:
            known = read(*earlier).join(new.select(KEY).distinct(), KEY, "left_semi").select(*new.columns)
            counts = counts.unionByName(count_newest(known, -1)).unionByName(count_newest(known.unionByName(new), 1))
        else:
            counts = counts.unionByName(count_newest(new, 1))
        totals = counts.groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in COUNTS])
        publish(totals.where("listings > 0"), batch_id)

    rows = listings.where(well_formed_position() & F.col(KEY).isNotNull()).select(*UPDATES_SCHEMA.names)
    writer = rows.writeStream.foreachBatch(add_changes)
    run_to_end(writer.option("checkpointLocation", f"{table_path}/_listings_progress").trigger(availableNow=True).start())
    return newest_version(spark, path, COUNTS_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIVE_REPORT_COUNTS_SQL = f"""{NEWEST_LISTINGS_CTES}
SELECT CASE WHEN starts_with(via, 'via ') THEN via[5:] ELSE via END AS platform,
       CAST(date_trunc('month', CAST(left(date, 10) AS DATE)) AS DATE) AS month_start, count(*) AS listings,
       count(*) FILTER (work_from_home = 'True') AS remote_listings, count(salary_standardized) AS paid_listings
FROM newest GROUP BY ALL"""
