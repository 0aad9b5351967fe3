"""Edge cases of the column expressions and reports, on small rows built
here. All names, texts and figures below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelens.functions.text import is_digits, list_pieces, list_tags, quoted_items, title_case
from hirelens.operators.cleaning import drop_malformed, key_violations, malformed_rows
from hirelens.plans import reports, trends
from hirelens.schema import POSTING_COLUMNS, POSTINGS_SCHEMA


def postings(spark, rows: list[dict]):
    """A postings table with the given columns set and the rest NULL."""
    full = [tuple(r.get(c) for c in POSTING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, POSTINGS_SCHEMA)


def test_digit_test_rejects_signs_points_spaces_and_line_breaks(spark):
    values = ["7", "007", None, "x7", "-1", "1.0", "", "7\n", " 7", "7 "]
    df = spark.createDataFrame([(v,) for v in values], "idx string")
    kept = [r.idx for r in drop_malformed(df).collect()]
    assert sorted(kept, key=str) == sorted(["7", "007", None], key=str)
    assert len(malformed_rows(df).collect()) == len(values) - 3
    assert df.select(is_digits("idx").alias("d")).where("idx = '7\n'").first().d is False


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = spark.createDataFrame([("acme.IO o'neil x-ray 3M a_b élan",), (None,), ("",)], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["Acme.Io O'Neil X-Ray 3m A_B Élan", None, ""]


def test_list_pieces_keep_quotes_and_split_inside_single_quotes(spark):
    df = spark.createDataFrame([("['x, y, and z']",), ("['sql', 'sql']",), ("[]",), (None,)], "s string")
    rows = df.select(list_pieces("s").alias("p"), list_tags("s").alias("t"), quoted_items("s").alias("q")).collect()
    assert rows[0].p == ["'x", "y", "and z'"]
    assert sorted(rows[0].t) == ["and z", "x", "y"]
    assert rows[0].q == ["x, y, and z"]
    assert rows[1].p == ["'sql'", "'sql'"]
    assert rows[2].p == [] and rows[2].q == []
    assert rows[3].p is None


def test_key_violations_report_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "data_job_id long")
    got = {(r.data_job_id, r.row_count) for r in key_violations(df).collect()}
    assert got == {(1, 2), (None, 1)}


def test_top_skills_share_counts_null_position_rows_in_the_denominator(spark):
    df = postings(spark, [
        {"data_job_id": 1, "idx": "1", "description_tokens": "['sql']"},
        {"data_job_id": 2, "idx": None, "description_tokens": "['sql']"},
    ])
    row = reports.top_skills(df).first()
    assert (row.technical_skills, row.frequency, row.freq_perc) == ("'sql'", 1, 50.0)


def test_skill_repeats_count_twice(spark):
    df = postings(spark, [
        {"data_job_id": 1, "idx": "1", "description_tokens": "['sql', 'sql']"},
        {"data_job_id": 2, "idx": "2", "description_tokens": "[]"},
        {"data_job_id": 3, "idx": "3", "description_tokens": None},
    ])
    quirk = reports.top_skills(df).first()
    fixed = reports.top_skills(df, corrected=True).first()
    assert (quirk.technical_skills, quirk.frequency, quirk.freq_perc) == ("'sql'", 2, 66.67)
    assert (fixed.technical_skills, fixed.frequency, fixed.freq_perc) == ("sql", 2, 66.67)


def _hourly(spark, pays, schedule=None):
    rows = [{"data_job_id": i, "idx": str(i), "salary_hourly": p, "schedule_type": schedule} for i, p in enumerate(pays)]
    groups = spark.createDataFrame([("Full-time and Part-time", "Full-time")], "schedule_type string, schedule_group string")
    return postings(spark, rows), groups


def test_hourly_pay_golden_groups(spark):
    df, groups = _hourly(spark, ["9", "10", "15", "22", "22", "25", "40", "45", "50", "61"], "Contractor")
    row = reports.hourly_pay_stats(df, groups).first()
    assert tuple(row)[1:] == (10, "$9.00", "$29.90", "$16.75", "$23.50", "$43.75", "$22.00", "$9.00")
    fixed = reports.hourly_pay_stats(df, groups, corrected=True).first()
    assert fixed.hourly_max == "$61.00"


def test_hourly_pay_quirks_and_corrections(spark):
    df, groups = _hourly(spark, ["9", "65", "120", "27.5"])
    quirk = reports.hourly_pay_stats(df, groups).first()
    assert (quirk.hourly_rate_schedule_type, quirk.number_of_jobs, quirk.hourly_max) == ("Uknown", 3, "$9.00")
    fixed = reports.hourly_pay_stats(df, groups, corrected=True).first()
    assert (fixed.hourly_rate_schedule_type, fixed.number_of_jobs, fixed.hourly_max) == ("Unknown", 4, "$120.00")


def test_yearly_pay_golden_group(spark):
    rows = [{"data_job_id": i, "idx": "1", "salary_yearly": p, "schedule_type": "Full-time"}
            for i, p in enumerate(["95000", "102500", "115000"])]
    row = reports.yearly_pay_stats(postings(spark, rows)).first()
    assert tuple(row)[2:] == ("$95,000.00", "$104,166.67", "$98,750.00", "$102,500.00", "$108,750.00",
                              "$95,000.00", "$115,000.00")


def test_yearly_null_and_unknown_schedules(spark):
    rows = [{"data_job_id": 1, "idx": "1", "salary_yearly": "90000", "schedule_type": None},
            {"data_job_id": 2, "idx": "2", "salary_yearly": "80000", "schedule_type": "Unknown"}]
    df = postings(spark, rows)
    assert [r.yearly_rate_schedule_type for r in reports.yearly_pay_stats(df).collect()] == ["Unknown", "Unknown"]
    assert [r.number_of_jobs for r in reports.yearly_pay_stats(df, corrected=True).collect()] == [2]


def test_companies_group_on_stored_name_by_default(spark):
    df = postings(spark, [{"data_job_id": 1, "company_name": "ACME"}, {"data_job_id": 2, "company_name": "acme"}])
    assert sorted(tuple(r) for r in reports.top_companies(df).collect()) == [("Acme", 1), ("Acme", 1)]
    assert [tuple(r) for r in reports.top_companies(df, corrected=True).collect()] == [("Acme", 2)]


def test_top_ties_break_by_key_with_null_last(spark):
    df = postings(spark, [{"data_job_id": i, "company_name": c} for i, c in enumerate(["B", None, "A"])])
    assert [r.company_name for r in reports.top_companies(df, n=2).collect()] == ["A", "B"]


def test_platform_trim_strips_a_character_set(spark):
    df = postings(spark, [{"data_job_id": 1, "via": "via iJobs"}, {"data_job_id": 2, "via": None}])
    assert sorted(reports.top_platforms(df).collect(), key=lambda r: str(r.platform)) == sorted(
        [("Jobs", 1), (None, 0)], key=lambda r: str(r[0])
    )
    assert {tuple(r) for r in reports.top_platforms(df, corrected=True).collect()} == {("iJobs", 1), (None, 0)}


def test_title_rules_case_sensitivity(spark):
    rules = spark.createDataFrame(
        [(1, "Senior Data Analyst", "contains", "sr"), (1, "Senior Data Analyst", "contains", "iv"),
         (2, "Mid-Level Data Analyst", "contains", "ii")],
        "rule_order int, label string, match_kind string, pattern string",
    )
    df = postings(spark, [{"data_job_id": 1, "title": "Quantitative Analyst"}, {"data_job_id": 2, "title": "Data Analyst II"},
                          {"data_job_id": 3, "title": "sr lead"}])
    quirk = {r.job_titles for r in reports.top_titles(df, rules).collect()}
    fixed = {r.job_titles for r in reports.top_titles(df, rules, corrected=True).collect()}
    assert quirk == {"Senior Data Analyst", "Data Analyst Ii"}
    assert fixed == {"Quantitative Analyst", "Mid-Level Data Analyst", "Senior Data Analyst"}


def test_days_without_postings_and_bad_range(spark):
    df = postings(spark, [{"data_job_id": 1, "date": "2023-01-01"}, {"data_job_id": 2, "date": "2023-01-03 10:00:00"}])
    got = [r.post_date for r in reports.days_without_postings(df, "2023-01-01", "2023-01-04").collect()]
    assert sorted(got) == [dt.date(2023, 1, 2), dt.date(2023, 1, 4)]
    with pytest.raises(ValueError):
        reports.days_without_postings(df, "2023-01-04", "2023-01-01")


def test_monthly_change_skips_empty_months(spark):
    rows = [{"data_job_id": i, "date": "2023-01-05"} for i in range(4)] + [
        {"data_job_id": 10 + i, "date": "2023-03-05"} for i in range(6)
    ]
    got = [tuple(r) for r in reports.monthly_postings(postings(spark, rows), 2023).collect()]
    assert got == [("January", 4, None), ("March", 6, 50.0)]
    filled = [tuple(r) for r in trends.monthly_postings_all(postings(spark, rows)).orderBy("month_start").collect()]
    assert filled[1] == (dt.date(2023, 2, 1), 0, -100.0) and filled[2][2] is None


def test_busiest_days_keep_ties(spark):
    counts = [9, 9, 8, 7, 6, 5, 4]
    rows, k = [], 0
    for day, n in enumerate(counts, start=1):
        for _ in range(n):
            rows.append({"data_job_id": k, "date": f"2023-01-{day:02d}"})
            k += 1
    assert len(reports.busiest_days(postings(spark, rows)).collect()) == 6


def test_benefit_tags_and_flags(spark):
    df = postings(spark, [
        {"data_job_id": 2, "company_name": "x-ray co", "extensions": "['5 hours ago', 'Full-time', 'Health insurance']"},
        {"data_job_id": 1, "extensions": "['3 days ago']"},
        {"data_job_id": 3, "extensions": "[]"},
        {"data_job_id": 4, "extensions": None},
    ])
    tagged = reports.posting_benefits(df).collect()
    assert [(r.data_job_id, r.company_name, r.benefits) for r in tagged] == [(2, "X-Ray Co", ["Full-time", "Health insurance"])]
    flags = [tuple(r) for r in reports.benefit_flags(df).collect()]
    assert flags == [("X-Ray Co", "Yes", "No", "No")]


def test_salary_coverage_on_empty_input(spark):
    empty = postings(spark, [])
    assert tuple(reports.salary_coverage(empty).first()) == (0, 0, 0, None)
    assert reports.record_count(empty).first().record_count == 0
    assert reports.unique_descriptions(empty).first().total_unique_records == 0


def test_percent_rounds_half_away_from_zero(spark):
    rows = [{"data_job_id": i, "salary_standardized": None if i == 0 else "1"} for i in range(800)]
    assert reports.salary_coverage(postings(spark, rows)).first().no_salary_percentage == 0.13


def test_sample_is_stable_for_a_seed_across_partitionings(spark):
    rows = [{"data_job_id": i, "idx": str(i)} for i in range(200)]
    df = postings(spark, rows)
    one = {r.data_job_id for r in reports.sample_postings(df.coalesce(1), seed=7).collect()}
    eight = {r.data_job_id for r in reports.sample_postings(df.repartition(8), seed=7).collect()}
    assert one == eight and len(one) == 5


def test_exact_mean_at_half_cent(spark):
    rows = [{"data_job_id": i, "idx": "1", "salary_yearly": p, "schedule_type": "A"} for i, p in enumerate(["1", "2", "2", "2", "2", "2", "2", "2"])]
    # mean 1.875 -> 1.88
    row = reports.yearly_pay_stats(postings(spark, rows)).first()
    assert row.yearly_avg == "$1.88"


def test_reports_do_not_depend_on_partitioning(spark):
    rows = [{"data_job_id": i, "idx": str(i), "company_name": f"c{i % 7}", "via": f"via b{i % 3}",
             "date": f"2023-0{1 + i % 9}-1{i % 9}"} for i in range(300)]
    df = postings(spark, rows)
    for report in (reports.top_companies, reports.top_platforms, reports.busiest_days):
        assert sorted(map(tuple, report(df.coalesce(1)).collect()), key=str) == sorted(
            map(tuple, report(df.repartition(7)).collect()), key=str
        )


def test_cleaning_is_idempotent(spark):
    df = postings(spark, [{"data_job_id": 1, "idx": "1"}, {"data_job_id": 2, "idx": "x"}, {"data_job_id": 3}])
    once = drop_malformed(df)
    assert sorted(map(tuple, drop_malformed(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def _updates(spark, rows: list[dict]):
    from hirelens.schema import UPDATES_SCHEMA

    columns = [f.name for f in UPDATES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], UPDATES_SCHEMA)


def test_update_conflicts_report_differing_rows_at_one_export_time(spark):
    from hirelens.plans import updates

    at, later = dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 1, 6, 9)
    rows = [
        # same id and time, pay differs and pay NULL on one row: three pay values
        {"data_job_id": 1, "exported_at": at, "salary_standardized": "50000", "schedule_type": "Full-time"},
        {"data_job_id": 1, "exported_at": at, "salary_standardized": "60000", "schedule_type": "Full-time"},
        {"data_job_id": 1, "exported_at": at, "salary_standardized": None, "schedule_type": "Full-time"},
        # exact repeats are not a conflict
        {"data_job_id": 2, "exported_at": at, "schedule_type": "Contractor"},
        {"data_job_id": 2, "exported_at": at, "schedule_type": "Contractor"},
        # different export times are ordered versions, not a conflict
        {"data_job_id": 3, "exported_at": at, "schedule_type": "Contractor"},
        {"data_job_id": 3, "exported_at": later, "schedule_type": "Part-time"},
        # only the scraper token differs
        {"data_job_id": 4, "exported_at": later, "job_id": "a"},
        {"data_job_id": 4, "exported_at": later, "job_id": "b"},
    ]
    got = {tuple(r) for r in updates.update_conflicts(_updates(spark, rows)).collect()}
    assert got == {(1, at, 3, 3, 3, 1), (4, later, 2, 2, 1, 1)}


def test_company_share_trend_folds_case_variants_per_month(spark):
    from hirelens.plans import employers

    rows = [
        {"data_job_id": 1, "company_name": "ACME", "date": "2023-01-03 10:00:00"},
        {"data_job_id": 2, "company_name": "acme", "date": "2023-01-20 10:00:00"},
        {"data_job_id": 3, "company_name": "Other", "date": "2023-01-21 10:00:00"},
        {"data_job_id": 4, "company_name": None, "date": "2023-02-01 10:00:00"},
        {"data_job_id": 5, "company_name": "Acme", "date": None},
    ]
    got = {tuple(r) for r in employers.company_share_trend(postings(spark, rows)).collect()}
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert got == {("Acme", jan, 2, 66.67), ("Other", jan, 1, 33.33), (None, feb, 1, 100.0)}


def test_title_class_monthly_counts_classes_per_month(spark):
    rules = spark.createDataFrame(
        [(1, "Senior Data Analyst", "contains", "sr"), (2, "Data Analyst", "equals", "data analyst")],
        "rule_order int, label string, match_kind string, pattern string",
    )
    rows = [
        {"data_job_id": 1, "title": "Sr Data Analyst", "date": "2023-03-01 00:00:00"},
        {"data_job_id": 2, "title": "DATA ANALYST", "date": "2023-03-02 00:00:00"},
        {"data_job_id": 3, "title": "Analyst (SRE team)", "date": "2023-03-03 00:00:00"},
        {"data_job_id": 4, "title": "Data Analyst", "date": "2023-04-01 00:00:00"},
    ]
    got = {tuple(r) for r in trends.title_class_monthly(postings(spark, rows), rules).collect()}
    mar, apr = dt.date(2023, 3, 1), dt.date(2023, 4, 1)
    assert got == {
        ("Senior Data Analyst", mar, 1, 33.33),
        ("Data Analyst", mar, 1, 33.33),
        ("Analyst (Sre Team)", mar, 1, 33.33),
        ("Data Analyst", apr, 1, 100.0),
    }


def test_group_totals_keep_a_null_group_and_a_hot_group_whole(spark):
    from hirelens.operators.ranking import with_group_total

    # one hot group holding most rows, a small group and a NULL group
    rows = [("hot", i % 7) for i in range(300)] + [("small", 5), ("small", 6)] + [(None, 2), (None, 3)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(4)
    got = with_group_total(df, "g", "v", "total").collect()
    assert len(got) == len(rows)
    expected = {"hot": sum(i % 7 for i in range(300)), "small": 11, None: 5}
    assert {r.g: r.total for r in got} == expected
    assert all(r.total == expected[r.g] for r in got)
    assert df.columns + ["total"] == with_group_total(df, "g", "v", "total").columns


def test_remote_pay_stats_split_and_exact_median(spark):
    from hirelens.plans import pay

    df = postings(spark, [
        {"work_from_home": "True", "salary_standardized": "100000"},
        {"work_from_home": "True", "salary_standardized": "50000.5"},
        {"work_from_home": "True", "salary_standardized": None},
        {"work_from_home": None, "salary_standardized": "70000"},
        {"work_from_home": "False", "salary_standardized": "n/a"},
    ])
    got = {r.work_mode: r for r in pay.remote_pay_stats(df).collect()}
    assert got["remote"].postings == 3 and got["remote"].paid_postings == 2
    assert str(got["remote"].median_pay) == "75000.25" and str(got["remote"].mean_pay) == "75000.25"
    assert got["not_remote"].postings == 2 and got["not_remote"].paid_postings == 1
    assert str(got["not_remote"].median_pay) == "70000.00" and got["not_remote"].paid_perc == 50.0


def test_pay_is_exact_to_the_last_decimal_and_for_any_length(spark):
    df, groups = _hourly(spark, ["20.00496"])
    assert reports.hourly_pay_stats(df, groups, corrected=True).first().hourly_max == "$20.00"
    df, groups = _hourly(spark, ["12345678901234567890", "15", "15", "16"])
    row = reports.hourly_pay_stats(df, groups).first()
    assert (row.number_of_jobs, row.hourly_min, row.hourly_median, row.hourly_mode) == (4, "$15.00", "$15.50", "$15.00")
