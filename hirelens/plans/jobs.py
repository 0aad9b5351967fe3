"""Jobs: each report bound to a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir``
holds ``job_postings.parquet`` (a raw listing export) and, as needed,
``posting_updates.parquet``, ``title_rules.parquet`` and
``schedule_groups.parquet``. Reports run on the cleaned postings: the
export with malformed result positions removed.

Jobs that store a table write below ``store_root`` (default: the session's
warehouse folder) and return the stored table read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.cleaning import drop_malformed as _clean
from hirelens.operators.cleaning import key_violations as _key_violations
from hirelens.plans import adverts, employer_names, employers, enrichment, history, ingest, models, pay, quality, reports, similarity, sketches, skill_premium, suite, trends, updates, volume_breaks as breaks
from hirelens.schema import UPDATES_SCHEMA
from hirelens.sources.store import store_path, write_table
from hirelens.sources.tables import (
    EDITED_REPOSTS,
    POSTINGS,
    UPDATES,
    conform_postings,
    read_export_csv,
    read_postings,
    read_schedule_groups,
    read_table,
    read_title_rules,
    read_updates,
    table_path,
)
from hirelens.streaming import live_counts
from hirelens.streaming import updates as streams


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned postings of the export in ``tables_dir``."""
    return _clean(read_postings(spark, tables_dir))


# ---------------------------------------------------------------- core reports


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.record_count(cleaned(spark, tables_dir))


def unique_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_descriptions(cleaned(spark, tables_dir))


def days_without_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.days_without_postings(cleaned(spark, tables_dir))


def repeated_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_postings(cleaned(spark, tables_dir))


def sample_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_postings(cleaned(spark, tables_dir))


def salary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_coverage(cleaned(spark, tables_dir))


def hourly_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_pay_stats(cleaned(spark, tables_dir), read_schedule_groups(spark, tables_dir))


def hourly_pay_stats_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_pay_stats(
        cleaned(spark, tables_dir), read_schedule_groups(spark, tables_dir), corrected=True
    )


def yearly_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_pay_stats(cleaned(spark, tables_dir))


def yearly_pay_stats_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_pay_stats(cleaned(spark, tables_dir), corrected=True)


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skills(cleaned(spark, tables_dir))


def top_skills_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skills(cleaned(spark, tables_dir), corrected=True)


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_companies(cleaned(spark, tables_dir))


def top_companies_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_companies(cleaned(spark, tables_dir), corrected=True)


def top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_titles(cleaned(spark, tables_dir), read_title_rules(spark, tables_dir))


def top_titles_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_titles(cleaned(spark, tables_dir), read_title_rules(spark, tables_dir), corrected=True)


def benefit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.benefit_frequency(cleaned(spark, tables_dir))


def posting_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.posting_benefits(cleaned(spark, tables_dir))


def company_benefits_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_benefits_preview(cleaned(spark, tables_dir))


def benefit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.benefit_flags(cleaned(spark, tables_dir))


def top_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_platforms(cleaned(spark, tables_dir))


def top_platforms_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_platforms(cleaned(spark, tables_dir), corrected=True)


def monthly_postings_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_postings(cleaned(spark, tables_dir), 2023)


def monthly_postings_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_postings(cleaned(spark, tables_dir), 2024)


def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_days(cleaned(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_locations(cleaned(spark, tables_dir))


# ---------------------------------------------------------------- load, check, clean, store


def load_postings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the export unchanged as ``postings_export``."""
    return ingest.store_postings(read_postings(spark, tables_dir), store_path(spark, "postings_export", store_root))


def load_csv_export(spark: SparkSession, csv_path: str, store_root: str | None = None) -> DataFrame:
    """Store a CSV export, a file or a folder of files, as ``postings_export``; a record
    that does not fit the layout fails the load and leaves the stored table alone."""
    return ingest.store_postings(read_export_csv(spark, csv_path), store_path(spark, "postings_export", store_root))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _key_violations(read_postings(spark, tables_dir), "data_job_id")


def drop_malformed(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the cleaned postings as ``postings_cleaned``."""
    return ingest.store_cleaned(read_postings(spark, tables_dir), store_path(spark, "postings_cleaned", store_root))


def malformed_postings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the rows cleaning removes as ``postings_malformed``."""
    return ingest.store_malformed(
        read_postings(spark, tables_dir), store_path(spark, "postings_malformed", store_root)
    )


def dedupe_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedupe_postings(read_postings(spark, tables_dir))


def ingest_postings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The whole load into ``postings``; returns the stored rows, or no rows
    when the key is broken (the violations go to
    ``postings_key_violations`` and the stored table is left alone)."""
    outcome = ingest.ingest_postings(
        read_postings(spark, tables_dir),
        store_path(spark, "postings", store_root),
        store_path(spark, "postings_key_violations", store_root),
    )
    return outcome.table


def write_postings_by_month(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the cleaned postings partitioned by month as ``postings_by_month``."""
    return ingest.store_by_month(read_postings(spark, tables_dir), store_path(spark, "postings_by_month", store_root))


# ---------------------------------------------------------------- trends


def monthly_postings_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_postings_all(cleaned(spark, tables_dir))


def daily_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_postings(cleaned(spark, tables_dir))


def weekday_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekday_postings(cleaned(spark, tables_dir))


def platform_monthly_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.platform_monthly_postings(cleaned(spark, tables_dir))


def remote_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.remote_share_by_month(cleaned(spark, tables_dir))


def skills_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.skills_by_month(cleaned(spark, tables_dir))


def volume_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks.volume_breaks(cleaned(spark, tables_dir))


# ---------------------------------------------------------------- quality


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(read_postings(spark, tables_dir))


def duplicate_advert_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_advert_groups(cleaned(spark, tables_dir))


def extension_tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.extension_tag_frequency(cleaned(spark, tables_dir))


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.company_name_variants(read_postings(spark, tables_dir))


def platform_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.platform_overlap(cleaned(spark, tables_dir))


# ---------------------------------------------------------------- pay


def salary_rate_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.salary_rate_mix(cleaned(spark, tables_dir))


def pay_coverage_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.pay_coverage_by_platform(cleaned(spark, tables_dir))


def skill_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.skill_pay_stats(cleaned(spark, tables_dir))


def skill_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skill_premium.skill_pay_premium(cleaned(spark, tables_dir), read_title_rules(spark, tables_dir))


def title_class_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.title_class_pay_stats(cleaned(spark, tables_dir), read_title_rules(spark, tables_dir))


def title_class_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.title_class_monthly(cleaned(spark, tables_dir), read_title_rules(spark, tables_dir))


def company_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.company_pay_stats(cleaned(spark, tables_dir))


def location_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.location_pay_stats(cleaned(spark, tables_dir))


# ---------------------------------------------------------------- employers and skills


def company_posting_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.company_posting_share(cleaned(spark, tables_dir))


def company_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.company_share_trend(cleaned(spark, tables_dir))


def benefits_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.benefits_by_company(cleaned(spark, tables_dir))


def remote_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.remote_pay_stats(cleaned(spark, tables_dir))


def title_class_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.title_class_top_skills(cleaned(spark, tables_dir), read_title_rules(spark, tables_dir))


def company_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.company_top_skills(cleaned(spark, tables_dir))


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employers.skill_cooccurrence(cleaned(spark, tables_dir))


def skill_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adverts.skill_bundles(cleaned(spark, tables_dir))


def employer_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employer_names.employer_name_matches(cleaned(spark, tables_dir))


def advert_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the export, the update feed and the table of edited re-posts."""
    edited = _clean(conform_postings(read_table(spark, tables_dir, EDITED_REPOSTS)))
    updated = _clean(read_updates(spark, tables_dir)).drop("exported_at")
    return adverts.advert_lifetimes(cleaned(spark, tables_dir).union(updated).union(edited))


def skills_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.skills_from_text(cleaned(spark, tables_dir))


def enrich_scrape(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the derived pay and skills as ``enriched_scrape``."""
    return write_table(enrichment.enrich_scrape(cleaned(spark, tables_dir)), store_path(spark, "enriched_scrape", store_root))


# ---------------------------------------------------------------- update feed


def merge_posting_updates(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the merged state as ``postings_current``."""
    merged = updates.merge_posting_updates(read_postings(spark, tables_dir), read_updates(spark, tables_dir))
    return write_table(merged, store_path(spark, "postings_current", store_root))


def posting_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store every version of each listing as ``posting_history``."""
    versions = history.posting_history(read_postings(spark, tables_dir), read_updates(spark, tables_dir))
    return write_table(versions, store_path(spark, "posting_history", store_root))


def analysis_postings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the typed listings as ``analysis_postings`` and the rows left out as
    ``analysis_postings_set_aside``."""
    tables = read_postings(spark, tables_dir), read_updates(spark, tables_dir)
    write_table(history.set_aside(*tables), store_path(spark, "analysis_postings_set_aside", store_root))
    typed = history.analysis_postings(*tables, read_title_rules(spark, tables_dir), read_schedule_groups(spark, tables_dir))
    return write_table(typed, store_path(spark, "analysis_postings", store_root))


def monthly_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_report_revisions(read_postings(spark, tables_dir), read_updates(spark, tables_dir))


def update_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.update_field_changes(read_postings(spark, tables_dir), read_updates(spark, tables_dir))


def update_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.update_latency_stats(read_updates(spark, tables_dir))


def late_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.late_update_rows(read_updates(spark, tables_dir))


def update_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.update_conflicts(read_updates(spark, tables_dir))


def new_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.new_listings_per_day(read_postings(spark, tables_dir), read_updates(spark, tables_dir))


# ---------------------------------------------------------------- streams


def _feed_table(spark: SparkSession, name: str, feed: str, store_root: str | None) -> str:
    """A stream's output folder, one per feed, so progress recorded for one
    feed is never applied to another."""
    digest = hashlib.sha1(feed.encode("utf-8")).hexdigest()[:12]
    return store_path(spark, f"{name}_{digest}", store_root)


def _feed(spark: SparkSession, tables_dir: str, table: str = UPDATES) -> tuple[str, str]:
    """The folder to stream and the names of its files: a table is either one
    file among the tables or a folder of part files."""
    path = table_path(tables_dir, table)
    files = spark.read.schema(UPDATES_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return tables_dir.rstrip("/"), f"{table}.parquet"
    return path, "*"


def stream_posting_updates(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stream the update feed into the live postings table ``postings_live_*``."""
    feed_dir, glob = _feed(spark, tables_dir)
    table = _feed_table(spark, "postings_live", table_path(tables_dir, UPDATES), store_root)
    return streams.stream_posting_updates(spark, read_postings(spark, tables_dir), feed_dir, table, glob)


def streaming_daily_listings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    feed_dir, glob = _feed(spark, tables_dir)
    table = _feed_table(spark, "daily_listings", table_path(tables_dir, UPDATES), store_root)
    return streams.stream_daily_listings(spark, feed_dir, table, glob)


def streaming_platform_counts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    feed_dir, glob = _feed(spark, tables_dir)
    table = _feed_table(spark, "platform_listings", table_path(tables_dir, UPDATES), store_root)
    return streams.stream_platform_counts(spark, feed_dir, table, glob)


def live_report_counts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stream the export and then its updates into the counts table ``report_counts_*``."""
    folder, files = _feed(spark, tables_dir, POSTINGS)
    export = spark.readStream.schema(read_table(spark, tables_dir, POSTINGS).schema).option("pathGlobFilter", files).parquet(folder)
    feed = streams.read_update_stream(spark, *_feed(spark, tables_dir))
    table = _feed_table(spark, "report_counts", table_path(tables_dir, UPDATES), store_root)
    return live_counts.stream_report_counts(spark, updates.as_versions(conform_postings(export)).unionByName(feed), table)


# ---------------------------------------------------------------- reposts, estimates, models, suite


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.repost_clusters(cleaned(spark, tables_dir))


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_postings(cleaned(spark, tables_dir))


def near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the export together with the table of edited re-posts."""
    edited = _clean(conform_postings(read_table(spark, tables_dir, EDITED_REPOSTS)))
    return similarity.near_duplicate_clusters(cleaned(spark, tables_dir).union(edited))


def approx_unique_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_unique_descriptions(cleaned(spark, tables_dir))


def approx_pay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_pay_quantiles(cleaned(spark, tables_dir))


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_skills(cleaned(spark, tables_dir))


def salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.salary_estimates(cleaned(spark, tables_dir))


def posting_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.posting_volume_forecast(cleaned(spark, tables_dir))


def posting_report_suite(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the cleaned postings and all nineteen reports below ``report_suite``."""
    return suite.run_report_suite(
        read_postings(spark, tables_dir),
        read_title_rules(spark, tables_dir),
        read_schedule_groups(spark, tables_dir),
        store_path(spark, "report_suite", store_root),
    )
