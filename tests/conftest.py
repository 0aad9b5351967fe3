"""Shared fixtures: one local Spark session and DuckDB views of the sample tables.

The sample tables live below the folder named by the TEST_DATA_DIR
environment variable (holding sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from hirelens.session import build_session

TABLES = ("job_postings", "posting_updates", "edited_reposts", "title_rules", "schedule_groups")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="hirelens-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(repr(_norm(tuple(r))) for r in rows)


def sql_rows(folder: str, sql: str):
    con = duck_for(folder)
    try:
        rel = con.sql(sql)
        return rel.columns, rel.fetchall()
    finally:
        con.close()
