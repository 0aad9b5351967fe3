"""Live counts agree with a batch report after any split of the feed. All built rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from hirelens.plans import jobs
from hirelens.plans.updates import as_versions
from hirelens.schema import POSTING_COLUMNS, POSTINGS_SCHEMA, UPDATES_SCHEMA
from hirelens.streaming import live_counts
from hirelens.streaming.updates import read_update_stream
from tests.conftest import as_bag, data_dir, sql_rows

ORDER = ["job_id", *(c for c in POSTING_COLUMNS if c != "job_id")]


def expected_counts(rows: list[dict]) -> Counter:
    newest: dict[int, dict] = {}
    rank = lambda r: (r["exported_at"] or dt.datetime.min, [(r.get(c) is not None, str(r.get(c))) for c in ORDER])
    for row in rows:
        key = row["data_job_id"]
        if key is not None and row["idx"] != "x" and (key not in newest or rank(row) > rank(newest[key])):
            newest[key] = row
    groups: dict[tuple, list] = {}
    for r in newest.values():
        month = r["date"] and dt.date.fromisoformat(r["date"][:10]).replace(day=1)
        groups.setdefault((r["via"] and r["via"].removeprefix("via "), month), []).append(r)
    return as_bag([
        (*group, len(own), sum(r["work_from_home"] == "True" for r in own), sum(r["salary_standardized"] is not None for r in own))
        for group, own in groups.items()
    ])


def test_counts_follow_a_feed_that_arrives_in_parts(spark, scratch):
    rng = random.Random(11)
    value = lambda *options: rng.choice([None, *options])
    row = lambda at: {
        "data_job_id": value(*range(15)),
        "idx": value("1", "x"),
        "via": value("via Board", "Board", "Other"),
        "description": value("a", "b", "ü"),
        "work_from_home": value("True"),
        "date": value("2023-01-31", "2023-02-05 10:00:00"),
        "salary_standardized": value("90000"),
        "exported_at": dt.datetime(2023, 3, 1) + dt.timedelta(days=rng.randrange(4), microseconds=rng.randrange(2) * 500) if at else None,
    }
    feed, table, seen = os.path.join(scratch, "count-feed"), os.path.join(scratch, "counts"), []
    for part in range(4):
        new = [row(part > 0) for _ in range(40)]
        seen += new
        again = new + seen[:10]  # repeated rows, some of them from earlier parts
        rows = [tuple(r.get(c) for c in UPDATES_SCHEMA.names) for r in again]
        spark.createDataFrame(rows, UPDATES_SCHEMA).repartition(2).write.mode("append").parquet(feed)
        counts = live_counts.stream_report_counts(spark, read_update_stream(spark, feed, files_per_batch=1), table)
        assert as_bag(counts.collect()) == expected_counts(seen)
    again = live_counts.stream_report_counts(spark, read_update_stream(spark, feed), table)
    assert as_bag(again.collect()) == expected_counts(seen)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_equal_the_batch_report(spark, scratch, folder):
    got = jobs.live_report_counts(spark, data_dir(folder), os.path.join(scratch, f"live-{folder}"))
    columns, expected = sql_rows(data_dir(folder), live_counts.LIVE_REPORT_COUNTS_SQL)
    assert got.columns == columns and as_bag(got.collect()) == as_bag(expected)


def test_listings_pass_no_keyed_state(spark, scratch, monkeypatch):
    """A call for each listing made long feeds slow; batches are now compared as tables."""
    queries, run_to_end = [], live_counts.run_to_end
    monkeypatch.setattr(live_counts, "run_to_end", lambda query: (queries.append(query), run_to_end(query)))
    assert jobs.live_report_counts(spark, data_dir("sf0.001"), os.path.join(scratch, "live-stateless")).count() > 0
    assert [q.lastProgress["stateOperators"] for q in queries] == [[]]


def test_streams_over_an_empty_feed_have_no_rows(spark, scratch):
    folder = os.path.join(scratch, "nothing")
    empty = spark.createDataFrame([], POSTINGS_SCHEMA)
    empty.write.parquet(f"{folder}/job_postings.parquet")
    os.makedirs(f"{folder}/posting_updates.parquet")
    for job in (jobs.live_report_counts, jobs.streaming_platform_counts, jobs.streaming_daily_listings):
        assert job(spark, folder, os.path.join(scratch, "nothing-counted")).count() == 0
    assert as_versions(empty).columns == UPDATES_SCHEMA.names
