"""The history of listings against a plain replay of shuffled updates. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from hirelens.plans import history, jobs
from hirelens.schema import POSTING_COLUMNS, POSTINGS_SCHEMA, UPDATES_SCHEMA
from hirelens.sources.tables import read_postings, read_updates
from tests.conftest import as_bag, data_dir

START = dt.datetime(2023, 1, 10)
ORDER = ["job_id", *(c for c in POSTING_COLUMNS if c != "job_id")]


def replay(postings: list[dict], updates: list[dict]) -> dict[int, list[tuple[dt.datetime | None, dict]]]:
    """Per id, the (time, state) of every version."""
    low = lambda row: [(row.get(c) is not None, str(row.get(c)).encode()) for c in ORDER]
    states: dict[tuple, dict] = {}
    for row in [*({**p, "exported_at": None} for p in postings), *updates]:
        key = row["data_job_id"], row["exported_at"]
        if key[0] is not None and (key not in states or low(row) > low(states[key])):
            states[key] = row
    versions: dict[int, list] = {}
    for (job, at), row in sorted(states.items(), key=lambda s: (s[0][0], s[0][1] is not None, s[0][1] or START)):
        state = {c: row.get(c) for c in POSTING_COLUMNS}
        own = versions.setdefault(job, [])
        if not own or own[-1][1] != state:
            own.append((at, state))
    return versions


@pytest.fixture(scope="module")
def feed(spark, scratch):
    """A folder of tables with repeated rows, ties, states that return and rows without ids."""
    rng = random.Random(7)
    value = lambda *options: rng.choice([None, *options])
    row = lambda: {
        "data_job_id": value(*range(12)),
        "idx": value("1", "2", "x3"),
        "job_id": value("a", "b"),
        "description": value("short", "long " * 50, "ünï"),
        "date": value("2022-12-31", "2023-02-05 10:00:00.000001"),
        "salary_standardized": value("90000"),
    }
    postings = [row() for _ in range(15)]
    updates = [{**row(), "exported_at": START + dt.timedelta(days=rng.randrange(0, 90, 9))} for _ in range(220)]
    postings += postings[:4]
    updates += updates[:30]
    rng.shuffle(updates)
    folder = os.path.join(scratch, "history-feed")
    for name, rows, schema in (("job_postings", postings, POSTINGS_SCHEMA), ("posting_updates", updates, UPDATES_SCHEMA)):
        table = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        table.repartition(4).write.parquet(f"{folder}/{name}.parquet")
    for name in ("title_rules", "schedule_groups"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder, postings, updates


def test_history_equals_a_replay(spark, scratch, feed):
    folder, postings, updates = feed
    got = jobs.posting_history(spark, folder, os.path.join(scratch, "history")).collect()
    expected = set()
    for versions in replay(postings, updates).values():
        ends = [at for at, _ in versions[1:]] + [None]
        expected |= {(*state.values(), k + 1, at, end) for k, ((at, state), end) in enumerate(zip(versions, ends, strict=True))}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_any_past_state_equals_the_updates_up_to_then(spark, feed):
    folder, postings, updates = feed
    versions = history.posting_history(read_postings(spark, folder), read_updates(spark, folder)).cache()
    for days in (-1, 0, 40, 41, 400):
        moment = START + dt.timedelta(days=days)
        known = replay(postings, [u for u in updates if u["exported_at"] <= moment])
        got = {tuple(r) for r in history.postings_as_of(versions, moment).collect()}
        assert got == {tuple(own[-1][1].values()) for own in known.values()}


def test_analysis_table_is_the_same_after_a_second_run(spark, scratch, feed):
    root = os.path.join(scratch, "analysis")
    folder, postings, updates = feed
    first = jobs.analysis_postings(spark, folder, root).collect()
    assert as_bag(jobs.analysis_postings(spark, folder, root).collect()) == as_bag(first)
    well_formed = [[r for r in rows if r["idx"] != "x3"] for rows in (postings, updates)]
    assert {r.data_job_id for r in first} == set(replay(*well_formed)) and len(first) == len(set(replay(*well_formed)))
    aside = spark.read.parquet(f"{root}/analysis_postings_set_aside")
    assert aside.count() == sum(r["idx"] == "x3" or r["data_job_id"] is None for r in postings + updates)

