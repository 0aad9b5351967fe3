"""Stored tables are replaced whole, feeds may be folders, and means are exact."""

from __future__ import annotations

import os
from statistics import median

from pyspark.sql import functions as F

from hirelens.functions.numbers import mean_cents
from hirelens.plans import ingest, jobs, pay, reports
from tests.conftest import as_bag, data_dir


def test_a_second_export_replaces_all_months(spark, scratch):
    export = spark.read.parquet(f"{data_dir('sf0.001')}/job_postings.parquet")
    path = os.path.join(scratch, "months")
    ingest.store_by_month(export, path)
    fewer = export.where("date like '2023-01%'")
    stored = ingest.store_by_month(fewer, path)
    assert as_bag(stored.drop("post_month").collect()) == as_bag(fewer.where("idx is null or idx rlike '^[0-9]+\\\\z'").collect())
    assert ingest.store_by_month(export.limit(0), path).count() == 0


def test_streams_read_a_feed_of_part_files(spark, scratch):
    folder = os.path.join(scratch, "feed")
    for name in ("job_postings", "posting_updates"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    live = jobs.stream_posting_updates(spark, folder, os.path.join(scratch, "live"))
    merged = jobs.merge_posting_updates(spark, folder, os.path.join(scratch, "merged"))
    assert as_bag(live.select(merged.columns).collect()) == as_bag(merged.collect())
    days = jobs.streaming_daily_listings(spark, folder, os.path.join(scratch, "days"))
    assert days.count() > 0


def test_mean_just_under_half_a_cent_is_rounded_down(spark):
    row = spark.range(1).select(mean_cents(F.lit("499.99").cast("decimal(38,12)"), F.lit(100_000)).alias("m")).first()
    assert str(row.m) == "0.00"


def test_seeded_sample_draws_copies_independently(spark):
    rows = [(i % 20, *["x"] * 6) for i in range(100)]
    listings = spark.createDataFrame(rows, "data_job_id long, " + ", ".join(f"{c} string" for c in reports.SAMPLE_COLUMNS[1:]))
    drawn = [[r.data_job_id for r in reports.sample_postings(listings, 5, seed).collect()] for seed in range(4)]
    assert all(len(d) == 5 for d in drawn) and max(len(set(d)) for d in drawn) > 2
    again = [r.data_job_id for r in reports.sample_postings(listings.repartition(7), 5, 0).collect()]
    assert sorted(again) == sorted(drawn[0])


def test_company_pay_on_built_rows(spark):
    rows = [("ACME co", "10"), ("acme CO", "20.5"), ("Acme Co", "x"), (None, "7"), ("", "1"), ("", "3"), ("b", None)]
    got = pay.company_pay_stats(spark.createDataFrame(rows, "company_name string, salary_standardized string")).collect()
    assert {tuple(r) for r in got} == {("Acme Co", 2, median([10, 20.5])), (None, 1, 7.0), ("", 2, 2.0)}
