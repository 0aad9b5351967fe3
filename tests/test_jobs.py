"""Jobs without a SQL statement of their answer, checked against brute
force, exact round trips, stated error bounds or held-out accuracy. Texts
and names built here are made up for the tests."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelens.plans import ingest, jobs, models, similarity, sketches, updates
from hirelens.schema import POSTING_COLUMNS, POSTINGS_SCHEMA
from hirelens.sources.tables import read_export_csv, read_postings, read_updates
from hirelens.streaming import updates as streams
from tests.conftest import as_bag, data_dir


def postings(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in POSTING_COLUMNS) for r in rows], POSTINGS_SCHEMA)


def fresh(scratch: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


# ---------------------------------------------------------------- clusters


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows:
        if r["data_job_id"] is None:
            continue
        parent.setdefault(r["data_job_id"], r["data_job_id"])
        keys = []
        if r.get("job_id") is not None:
            keys.append(("j", r["job_id"]))
        if r.get("company_name") is not None and r.get("description") is not None:
            keys.append(("c", r["company_name"], r["description"]))
        for k in keys:
            by_key.setdefault(k, []).append(r["data_job_id"])
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    roots = {i: find(i) for i in parent}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {(i, root, sizes[root]) for i, root in roots.items()}


def test_repost_clusters_match_union_find(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        rows.append({
            "data_job_id": rng.randrange(300) if i % 50 else None,
            "job_id": f"t{rng.randrange(250)}" if rng.random() < 0.9 else None,
            "company_name": rng.choice(["A", "B", None]),
            "description": rng.choice(["ad one", "ad two", "ad three", None]),
        })
    # a long chain: 0-1 share a token, 1-2 share an advert, 2-3 a token, ...
    for k in range(40):
        rows.append({"data_job_id": 1000 + k, "job_id": f"chain{k // 2}" if k % 2 == 0 else f"chain{(k - 1) // 2}",
                     "company_name": "C", "description": f"link {(k + 1) // 2}"})
    got = {tuple(r) for r in similarity.repost_clusters(postings(spark, rows)).collect()}
    assert got == _brute_clusters(rows)


def test_repost_clusters_on_sample_tables(spark):
    df = jobs.repost_clusters(spark, data_dir("odd"))
    raw = jobs.cleaned(spark, data_dir("odd")).select("data_job_id", "job_id", "company_name", "description").collect()
    assert {tuple(r) for r in df.collect()} == _brute_clusters([r.asDict() for r in raw])


# ---------------------------------------------------------------- near duplicates


def _shingle_set(text):
    words = [w for w in text.lower().split() if w]
    if len(words) < 5:
        return {" ".join(words)}
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def _jaccard(a, b):
    sa, sb = _shingle_set(a), _shingle_set(b)
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(vocab) for _ in range(rng.randrange(60, 200))] for _ in range(15)]
    rows, k = [], 0
    for base in bases:
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randrange(0, 4)):  # light edits
                words[rng.randrange(len(words))] = rng.choice(vocab)
            rows.append({"data_job_id": k, "idx": "1", "description": " ".join(words)})
            k += 1
    rows.append({"data_job_id": k, "description": "short ad"})
    rows.append({"data_job_id": k + 1, "description": "Short  AD"})
    got = {(r.id_a, r.id_b): r.similarity for r in similarity.near_duplicate_postings(postings(spark, rows)).collect()}
    expected = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a["description"] != b["description"]:
                s = _jaccard(a["description"], b["description"])
                if s >= 0.7:
                    expected[(min(a["data_job_id"], b["data_job_id"]), max(a["data_job_id"], b["data_job_id"]))] = s
    assert all(s >= 0.7 for s in got.values())
    for pair, s in got.items():
        assert abs(s - expected[pair]) < 1e-12
    strong = [p for p, s in expected.items() if s >= 0.9]
    assert strong and sum(p in got for p in strong) >= 0.9 * len(strong)


def test_clusters_of_edited_texts_on_built_rows(spark):
    rng = random.Random(5)
    first, second, third = ([f"w{rng.randrange(500)}" for _ in range(80)] for _ in range(3))
    edited = lambda words: " ".join([*words[:-1], "changed"])
    texts = [
        (9, " ".join(first)), (4, edited(first)), (7, " ".join(first)),
        (1, " ".join(second)), (2, " ".join(second)),  # identical only: no cluster
        (3, " ".join(third)), (3, edited(third)),  # two texts of one id: no link
        (5, None), (None, edited(first)),
    ]
    rows = postings(spark, [{"data_job_id": i, "description": t} for i, t in texts + texts[:2]])
    got = {tuple(r) for r in similarity.near_duplicate_clusters(rows).collect()}
    assert got == {(i, 4, 9, 3) for i in (4, 7, 9)}


# ---------------------------------------------------------------- sketches


def test_sketches_meet_their_bounds(spark):
    tables = data_dir("sf0.01")
    cleaned = jobs.cleaned(spark, tables)
    exact = cleaned.agg(F.count_distinct("description")).first()[0]
    approx = sketches.approx_unique_descriptions(cleaned).first().approx_unique
    assert abs(approx - exact) <= 0.05 * exact
    assert sketches.approx_unique_descriptions(cleaned).first().approx_unique == approx

    mentions = cleaned.select(F.explode(F.regexp_extract_all("description_tokens", F.lit(r"'([^']*)'"), 1)).alias("s"))
    counts = {r.s: r["count"] for r in mentions.groupBy("s").count().collect()}
    total = sum(counts.values())
    got = {r.skill: r.approx_mentions for r in sketches.approx_top_skills(cleaned).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.005 * total and abs(got[s] - counts[s]) <= 0.001 * total for s in got)

    q = sketches.approx_pay_quantiles(cleaned).collect()
    assert all(r.p25 <= r.p50 <= r.p75 for r in q)


# ---------------------------------------------------------------- load, ingest, month partitions


def test_csv_round_trip_keeps_nulls_empty_strings_quotes_and_line_breaks(spark, scratch):
    folder = fresh(scratch, "csv")
    header = ",".join(POSTING_COLUMNS)
    blanks = "," * (len(POSTING_COLUMNS) - 4)
    line1 = f'1,,"","a ""quoted"" title\nsecond line"{blanks}'
    line2 = f'2,7,plain,x{blanks}'
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as out:
        out.write(header + "\n" + line1 + "\n" + line2 + "\n")
    rows = sorted(read_export_csv(spark, folder).collect(), key=lambda r: r.data_job_id)
    assert rows[0].idx is None and rows[0].title == ""
    assert rows[0].company_name == 'a "quoted" title\nsecond line'
    assert rows[1].title == "plain" and rows[1].salary is None


def test_csv_short_row_fails(spark, scratch):
    folder = fresh(scratch, "csv-short")
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(POSTING_COLUMNS) + "\n1,2,3\n")
    with pytest.raises(Exception):
        read_export_csv(spark, folder).collect()


def test_load_twice_keeps_one_copy(spark, scratch):
    target = os.path.join(fresh(scratch, "load"), "postings")
    raw = read_postings(spark, data_dir("odd"))
    ingest.store_postings(raw, target)
    stored = ingest.store_postings(raw, target)
    assert as_bag(stored.collect()) == as_bag(raw.collect())


def test_ingest_refuses_a_broken_key_and_keeps_the_old_table(spark, scratch):
    root = fresh(scratch, "ingest")
    target, report = os.path.join(root, "postings"), os.path.join(root, "violations")
    good = postings(spark, [{"data_job_id": 1, "idx": "1"}, {"data_job_id": 2, "idx": "x"}])
    ok = ingest.ingest_postings(good, target, report)
    assert ok.ok and [r.data_job_id for r in ok.table.collect()] == [1]
    bad = postings(spark, [{"data_job_id": 5}, {"data_job_id": 5}, {"data_job_id": None}])
    failed = ingest.ingest_postings(bad, target, report)
    assert not failed.ok and failed.table.count() == 0
    assert {(r.data_job_id, r.row_count) for r in failed.violations.collect()} == {(5, 2), (None, 1)}
    assert [r.data_job_id for r in spark.read.parquet(target).collect()] == [1]


def test_month_partitions_hold_exactly_the_cleaned_rows(spark, scratch):
    target = os.path.join(fresh(scratch, "months"), "by_month")
    raw = read_postings(spark, data_dir("odd"))
    stored = ingest.store_by_month(raw, target)
    expected = ingest.with_post_month(ingest.drop_malformed(raw))
    assert as_bag(stored.collect()) == as_bag(expected.collect())
    months = [d for d in os.listdir(target) if d.startswith("post_month=")]
    assert "post_month=__HIVE_DEFAULT_PARTITION__" in months or stored.where("post_month IS NULL").count() == 0


# ---------------------------------------------------------------- streams


def _feed_in_files(spark, scratch, tables, parts):
    """The update feed split into ``parts`` files in stored order."""
    feed = fresh(scratch, "feed")
    rows = read_updates(spark, tables).withColumn("_pos", F.monotonically_increasing_id())
    ordered = rows.orderBy("_pos").collect()
    size = -(-len(ordered) // parts)
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    schema = read_updates(spark, tables).schema
    for n, chunk in enumerate(chunks):
        spark.createDataFrame([tuple(r)[:-1] for r in chunk], schema).coalesce(1).write.parquet(
            os.path.join(feed, f"part{n:03d}")
        )
    return feed, len(chunks)


def _move_parts(src_root, dst, names):
    for name in names:
        for f in os.listdir(os.path.join(src_root, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src_root, name, f), os.path.join(dst, f"{name}-{f}"))


def test_stream_upsert_equals_batch_merge_across_restarts(spark, scratch):
    tables = data_dir("odd")
    staged, parts = _feed_in_files(spark, scratch, tables, 5)
    names = sorted(os.listdir(staged))
    feed = fresh(scratch, "landing")
    table = os.path.join(fresh(scratch, "live"), "postings")
    base = read_postings(spark, tables)
    _move_parts(staged, feed, names[:2])
    streams.stream_posting_updates(spark, base, feed, table, files_per_batch=1)
    _move_parts(staged, feed, names[2:])
    streams.stream_posting_updates(spark, base, feed, table, files_per_batch=2)
    final = streams.stream_posting_updates(spark, base, feed, table)  # restart with nothing new
    expected = updates.merge_posting_updates(base, read_updates(spark, tables))
    assert as_bag(final.collect()) == as_bag(expected.collect())


def test_stream_counts_survive_restarts(spark, scratch):
    tables = data_dir("odd")
    staged, _ = _feed_in_files(spark, scratch, tables, 4)
    names = sorted(os.listdir(staged))
    feed = fresh(scratch, "landing2")
    out = fresh(scratch, "counts")
    _move_parts(staged, feed, names[:1])
    streams.stream_daily_listings(spark, feed, os.path.join(out, "daily"), files_per_batch=1)
    streams.stream_platform_counts(spark, feed, os.path.join(out, "boards"), files_per_batch=1)
    _move_parts(staged, feed, names[1:])
    daily = streams.stream_daily_listings(spark, feed, os.path.join(out, "daily"), files_per_batch=1)
    boards = streams.stream_platform_counts(spark, feed, os.path.join(out, "boards"))
    upd = read_updates(spark, tables)
    exp_daily = upd.where("date IS NOT NULL").groupBy(F.to_date(F.substring("date", 1, 10)).alias("d")).agg(
        F.count_distinct("data_job_id"))
    exp_boards = upd.groupBy(F.regexp_replace("via", r"\Avia ", "").alias("p")).agg(F.count_distinct("data_job_id"))
    assert as_bag(daily.collect()) == as_bag(exp_daily.collect())
    assert as_bag(boards.collect()) == as_bag(exp_boards.collect())


# ---------------------------------------------------------------- models


def test_pay_estimates_beat_the_mean_on_held_out_listings(spark):
    cleaned = jobs.cleaned(spark, data_dir("sf0.1"))
    paid = cleaned.where(F.col("salary_standardized").rlike(r"\A[0-9]+(\.[0-9]+)?\z"))
    held = F.abs(F.xxhash64("data_job_id")) % 5 == 0
    train, test = paid.where(~held), paid.where(held)
    estimates = models.apply_pay_estimator(test, models.fit_pay_estimator(train))
    truth = test.select("data_job_id", F.col("salary_standardized").cast("double").alias("pay"))
    mean = train.agg(F.avg(F.col("salary_standardized").cast("double"))).first()[0]
    scored = estimates.join(truth, "data_job_id").agg(
        F.avg(F.abs(F.col("estimated_pay").cast("double") - F.col("pay"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("pay"))).alias("baseline"),
    ).first()
    assert scored.model < 0.5 * scored.baseline


def test_salary_estimates_cover_every_unpaid_listing(spark):
    cleaned = jobs.cleaned(spark, data_dir("odd"))
    out = models.salary_estimates(cleaned)
    assert out.count() == cleaned.where("salary_standardized IS NULL").count()
    assert out.where("estimated_pay IS NULL OR estimated_pay < 0").count() == 0


def test_volume_forecast_beats_a_flat_forecast_on_held_out_weeks(spark):
    cleaned = jobs.cleaned(spark, data_dir("sf0.1"))
    cut = "2024-02-23"
    train = cleaned.where(F.substring("date", 1, 10) < cut)
    forecast = models.posting_volume_forecast(train, horizon_days=28)
    actual = cleaned.where(F.substring("date", 1, 10) >= cut).groupBy(
        F.to_date(F.substring("date", 1, 10)).alias("forecast_date")).agg(F.count(F.lit(1)).alias("actual"))
    flat = train.where(F.substring("date", 1, 10) >= "2024-01-26").count() / 28.0
    joined = forecast.join(actual, "forecast_date").agg(
        F.avg(F.abs(F.col("forecast_count") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.lit(flat) - F.col("actual"))).alias("flat"),
    ).first()
    assert joined.model <= joined.flat
    assert forecast.count() == 28 and forecast.where("forecast_count < 0").count() == 0


# ---------------------------------------------------------------- report suite


def test_report_suite_stores_every_report_as_computed_directly(spark, scratch):
    from hirelens.plans import suite
    from hirelens.sources.tables import read_schedule_groups, read_title_rules

    tables = data_dir("odd")
    export = read_postings(spark, tables)
    rules, groups = read_title_rules(spark, tables), read_schedule_groups(spark, tables)
    root = fresh(scratch, "suite")
    summary = {r["report"]: r for r in suite.run_report_suite(export, rules, groups, root, concurrent_jobs=3).collect()}
    builders = suite.report_suite(rules, groups)
    assert set(summary) == set(builders)
    cleaned = jobs.cleaned(spark, tables)
    for name, build in builders.items():
        stored = spark.read.parquet(summary[name]["path"])
        assert stored.count() == summary[name]["rows"], name
        if name == "sample_postings":
            # a random draw: the stored rows are cleaned rows, as many as asked for
            direct_count = build(cleaned).count()
            assert stored.count() == direct_count, name
            assert stored.exceptAll(cleaned.select(*stored.columns)).count() == 0
            continue
        if name in ("company_benefits", "benefit_flags"):
            # rows sharing an id at the cut may be either; compare the row counts
            ids = build(cleaned).count()
            assert stored.count() == ids, name
            continue
        assert as_bag(stored.collect()) == as_bag(build(cleaned).collect()), name
