"""Plan checks: no Python evaluation, pruned scans, pushed filters, and no
shuffle where none is needed."""

from __future__ import annotations

import pytest

from hirelens.plans import jobs, reports
from tests.conftest import data_dir

PLAIN_REPORTS = [
    "record_count", "unique_descriptions", "days_without_postings", "repeated_postings", "salary_coverage",
    "hourly_pay_stats", "yearly_pay_stats_corrected", "top_skills", "top_companies_corrected", "top_titles_corrected",
    "benefit_frequency", "posting_benefits", "top_platforms", "monthly_postings_2023", "busiest_days",
    "top_locations", "skills_by_month", "skill_cooccurrence", "title_class_pay_stats", "company_posting_share",
    "update_field_changes", "near_duplicate_postings", "title_class_top_skills", "remote_pay_stats",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_tag_sets_need_no_shuffle(spark):
    assert "Exchange" not in plan_of(jobs.posting_benefits(spark, data_dir("sf0.01")))


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.top_locations(spark, data_dir("sf0.01")))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "job_location" in schema and "idx" in schema and "description" not in schema


def test_year_reports_push_a_date_range_to_the_scan(spark):
    plan = plan_of(jobs.monthly_postings_2024(spark, data_dir("sf0.01")))
    pushed = plan[plan.index("PushedFilters:"):].split("\n")[0]
    assert "GreaterThanOrEqual(date,2024-)" in pushed and "LessThan(date,2025-)" in pushed


def test_top_k_does_not_sort_everything(spark):
    plan = plan_of(reports.top_companies(jobs.cleaned(spark, data_dir("sf0.01"))))
    assert "TakeOrderedAndProject" in plan
