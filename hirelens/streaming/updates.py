"""Structured Streaming over the listing update feed.

All three jobs read the feed folder as a file stream, keep their progress
in a checkpoint folder beside their output, and can be stopped and
restarted at any point: Spark replays an unfinished micro-batch with the
same batch id, and every write below is keyed by that id or replaces a
whole result, so a replay has no extra effect.

* :func:`stream_posting_updates` upserts each listing's newest version.
  Each micro-batch is reduced to its newest version per id and written to
  its own folder (``updates/batch=<id>``); the current table is the newest
  version per id over the starting export and every batch folder
  (merge on read). Versions are ordered by ``exported_at``, never by
  arrival, so a late row still wins when it is the newest and an old one
  arriving late never overwrites a newer one.
* :func:`stream_daily_listings` and :func:`stream_platform_counts` keep
  distinct listing counts per day / per board: streaming de-duplication of
  (group, id) pairs followed by a count. No watermark is set because no
  row may be dropped for lateness, so the de-duplication state grows with
  the number of distinct pairs; it lives in the state store (RocksDB in
  the recommended session settings), spread over the cluster by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions.text import listing_day, without_via_prefix
from hirelens.operators.upsert import newest_versions
from hirelens.operators.versions import with_places
from hirelens.plans.updates import KEY, VERSION_ORDER, as_versions, newest_listings
from hirelens.schema import UPDATES_SCHEMA
from hirelens.sources.store import add_version, is_stored, newest_version, remove_version, write_table

PROGRESS = "_progress"


def read_update_stream(
    spark: SparkSession, feed_dir: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The update feed as a stream: the Parquet files of ``feed_dir``
    (only those matching ``file_glob`` when given), picked up as they land."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def publisher(path: str, kept: int = 2) -> Callable[[DataFrame, int], None]:
    """Stores each micro-batch as a version of the table at ``path``.

    A replayed batch adds nothing. Of the versions written in this run, the last ``kept``
    stay, so that those who still read the one before can finish.
    """
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = add_version(batch, path, batch_id)
        if folder:
            written.append(folder)
        while len(written) > kept:
            remove_version(batch.sparkSession, written.pop(0))

    return publish


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_postings(table_path: str, spark: SparkSession) -> DataFrame:
    """The live postings table: newest version per id over the starting
    export and every applied micro-batch."""
    base = spark.read.parquet(f"{table_path}/base")
    applied = spark.read.parquet(f"{table_path}/updates").select(*base.columns)
    return newest_listings(with_places(base).unionByName(with_places(applied)))


def stream_posting_updates(
    spark: SparkSession,
    postings: DataFrame,
    feed_dir: str,
    table_path: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the update feed into the postings table at ``table_path``.

    ``postings`` is the starting export; the first start stores it as the
    table's base, later ones go on from there. The stream runs until the feed is read to its end
    (``availableNow``) and the current table is returned.
    """
    if not is_stored(spark, f"{table_path}/base"):
        base = write_table(as_versions(postings), f"{table_path}/base")
        # an empty batch folder, so the table reads the same before any batch
        base.limit(0).write.mode("overwrite").parquet(f"{table_path}/updates/batch=-1")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        newest = newest_versions(batch, KEY, VERSION_ORDER)
        newest.write.mode("overwrite").parquet(f"{table_path}/updates/batch={batch_id}")

    query = (
        read_update_stream(spark, feed_dir, file_glob, files_per_batch)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{table_path}/{PROGRESS}")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return current_postings(table_path, spark)


def _stream_distinct_counts(
    spark: SparkSession,
    feed_dir: str,
    group: Column,
    group_name: str,
    count_name: str,
    table_path: str,
    keep: Column | None = None,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    feed = read_update_stream(spark, feed_dir, file_glob, files_per_batch)
    if keep is not None:
        feed = feed.where(keep)
    pairs = feed.select(group.alias(group_name), F.col(KEY)).dropDuplicates([group_name, KEY])
    counts = pairs.groupBy(group_name).agg(F.count(F.lit(1)).alias(count_name))

    publish = publisher(f"{table_path}/counts")  # complete mode: each batch carries the whole result

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{table_path}/{PROGRESS}")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    kinds = dict(counts.dtypes)
    return newest_version(spark, f"{table_path}/counts", f"{group_name} {kinds[group_name]}, {count_name} long")


def stream_daily_listings(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Distinct listings per listing day, late rows counted for their day."""
    return _stream_distinct_counts(
        spark,
        feed_dir,
        listing_day("date"),
        "listing_day",
        "listings",
        table_path,
        keep=F.col("date").isNotNull(),
        file_glob=file_glob,
        files_per_batch=files_per_batch,
    )


def stream_platform_counts(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Distinct listings per job board ('via ' removed; NULL its own board)."""
    return _stream_distinct_counts(
        spark,
        feed_dir,
        without_via_prefix("via"),
        "platform",
        "listings",
        table_path,
        file_glob=file_glob,
        files_per_batch=files_per_batch,
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each stream holds once the whole feed has been read.

STREAMING_DAILY_LISTINGS_SQL = """SELECT CAST(strptime(left(date, 10), '%Y-%m-%d') AS DATE) AS listing_day,
       count(DISTINCT data_job_id) AS listings
FROM posting_updates WHERE date IS NOT NULL GROUP BY 1"""

STREAMING_PLATFORM_COUNTS_SQL = """SELECT CASE WHEN starts_with(via, 'via ') THEN via[5:] ELSE via END AS platform,
       count(DISTINCT data_job_id) AS listings
FROM posting_updates GROUP BY 1"""
