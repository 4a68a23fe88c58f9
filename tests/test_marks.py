"""The marks build: row set, ids, required columns, and the wire round trip."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import norm
from trademill.operators.marks import MARK_COLUMNS
from trademill.plans import jobs
from trademill.sources.tables import read_table

CLOCK = "2024-07-01T00:00:00Z"
APP_NR = re.compile(r"<span[^>]*(?:id|name)=\"[^\"]*txtAppNr\"[^>]*>(.*?)</span>", re.S)


@pytest.fixture(scope="module")
def marks(spark, tiny):
    return jobs.build_marks(spark, tiny, CLOCK).cache()


def test_one_mark_per_detail_capture_with_a_number(spark, tiny, marks):
    # Brute force: a regex over the raw pages, outside Spark.
    pdf = read_table(spark, tiny, "captures").select("navigation_id", "attempt", "position", "html").toPandas()
    expected = {}
    for r in pdf.itertuples():
        html = r.html or ""
        if "MainContent_divMainTab" not in html:
            continue
        m = APP_NR.search(html)
        if m and m.group(0).find("display:none") < 0 and m.group(1).strip():
            expected[(r.navigation_id, int(r.attempt), int(r.position))] = m.group(1).strip()
    want = sorted((nav, str(pos), number) for (nav, _, pos), number in expected.items())
    built = marks.select("navigation_id", "tags", "application_number").collect()
    got = sorted((r.navigation_id, r.tags["position"], r.application_number) for r in built)
    assert got == want


def test_ids_are_unique_and_encode_the_capture_time(marks):
    rows = marks.select("id", "collected_at", "id_date", "id_month").collect()
    assert len({r.id for r in rows}) == len(rows)
    for r in rows:
        assert r.id_date == r.collected_at.date()
        assert r.id_month == r.collected_at.year * 100 + r.collected_at.month


def test_table_shape(marks):
    assert marks.columns == MARK_COLUMNS + ["id_month"]
    required = ["id", "collected_at", "office_code", "navigation_id", "id_date", "recorded_at"]
    assert marks.where(" OR ".join(f"{c} IS NULL" for c in required)).count() == 0
    groups = ["priorities", "classifications", "vienna_classes", "owners", "assignees", "applicants",
              "representatives", "correspondents", "licensees", "designations", "histories", "events"]
    assert marks.where(" OR ".join(f"{g} IS NULL" for g in groups)).count() == 0
    assert marks.where(F.size("events") != 1).count() == 0
    assert marks.where(F.col("status").isNotNull()).count() == 0


def test_rerun_gives_the_same_ids(spark, tiny, marks):
    again = jobs.build_marks(spark, tiny, CLOCK).select("id")
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in marks.select("id").collect())
