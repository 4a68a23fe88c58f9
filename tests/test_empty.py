"""Every job runs on empty tables (same schemas, no rows) and returns no rows."""

from __future__ import annotations

import inspect
import os

import pytest

from trademill.plans import jobs
from trademill.sources.tables import INPUT_TABLES

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)


@pytest.fixture(scope="module")
def empty_tables(spark, tiny, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        schema = spark.read.parquet(os.path.join(tiny, f"{table}.parquet")).schema
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).count() == 0
