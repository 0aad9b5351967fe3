"""The whole analysis as one job: clean once, store, then compute and store
every report of the original analysis from the stored cleaned table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans import reports
from hirelens.plans.ingest import store_cleaned
from hirelens.sources.store import write_table


def report_suite(title_rules: DataFrame, schedule_groups: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The nineteen reports, each as a function of the cleaned postings."""
    return {
        "record_count": reports.record_count,
        "unique_descriptions": reports.unique_descriptions,
        "days_without_postings": reports.days_without_postings,
        "repeated_postings": reports.repeated_postings,
        "sample_postings": reports.sample_postings,
        "salary_coverage": reports.salary_coverage,
        "hourly_pay_stats": lambda j: reports.hourly_pay_stats(j, schedule_groups),
        "yearly_pay_stats": reports.yearly_pay_stats,
        "top_skills": reports.top_skills,
        "top_companies": reports.top_companies,
        "top_titles": lambda j: reports.top_titles(j, title_rules),
        "benefit_frequency": reports.benefit_frequency,
        "company_benefits": reports.company_benefits_preview,
        "top_platforms": reports.top_platforms,
        "monthly_postings_2023": lambda j: reports.monthly_postings(j, 2023),
        "monthly_postings_2024": lambda j: reports.monthly_postings(j, 2024),
        "busiest_days": reports.busiest_days,
        "top_locations": reports.top_locations,
        "benefit_flags": reports.benefit_flags,
    }


def run_report_suite(
    export: DataFrame,
    title_rules: DataFrame,
    schedule_groups: DataFrame,
    out_root: str,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Clean the export, store it at ``out_root/cleaned``, then store each
    report at ``out_root/<report>``; returns (report, path, rows).

    Every report reads the stored cleaned table, so the cleaning runs once,
    lineage stays short and a lost executor only recomputes from storage.
    Up to ``concurrent_jobs`` reports are written at the same time: Spark
    schedules jobs submitted from several threads side by side, so the
    short final stages of one report (a top-k, a window over a few hundred
    days) do not leave the rest of the cluster idle.
    """
    spark: SparkSession = export.sparkSession
    root = out_root.rstrip("/")
    cleaned = store_cleaned(export, f"{root}/cleaned")

    def store(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, str, int]:
        name, build = item
        path = f"{root}/{name}"
        return name, path, write_table(build(cleaned), path).count()

    reports_to_write = list(report_suite(title_rules, schedule_groups).items())
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        written = list(pool.map(store, reports_to_write))
    summary = spark.createDataFrame(written, "report string, path string, rows bigint")
    return summary.select("report", "path", F.col("rows"))
