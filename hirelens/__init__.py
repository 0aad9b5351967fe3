"""Spark jobs that clean scraped job-listing exports and report on them.

The library is organised the way a Spark job is written:

* ``sources``   -- reading exports and reference tables, storing results;
* ``functions`` -- column expressions shared by the jobs (digit tests, tag
  list parsing, title case, exact percentages, currency text);
* ``operators`` -- table-level building blocks that take column names
  (top values, grouped distributions, tag frequencies, calendars,
  rule labelling, upserts, connected components, near-duplicate search);
* ``plans``     -- the reports themselves, as DataFrame -> DataFrame
  functions, plus ``plans.jobs`` which binds each report to a folder of
  Parquet tables;
* ``streaming`` -- Structured Streaming jobs over the listing update feed.

Every report is lazy: it returns a DataFrame and never collects rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
