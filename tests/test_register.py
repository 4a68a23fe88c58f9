"""Register reports against brute-force pandas versions over the same marks."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trademill.operators import register as reg
from trademill.operators.ranking import global_rank, grouped_rank
from trademill.plans import jobs


@pytest.fixture(scope="module")
def marks(spark, small):
    return jobs._register_marks(spark, small).cache()


@pytest.fixture(scope="module")
def marks_pd(marks):
    pdf = marks.select(
        "id", "collected_at", "office_code", "application_number", "application_date", "status_raw",
        F.col("events")[0]["publication_status"].alias("status"),
    ).toPandas()
    return pdf


def latest_by_key(pdf: pd.DataFrame) -> pd.DataFrame:
    keyed = pdf[pdf.application_number.notna()].sort_values(["collected_at", "id"])
    last = keyed.groupby(["office_code", "application_number"], dropna=False).tail(1)
    counts = keyed.groupby(["office_code", "application_number"], dropna=False).size().rename("observations")
    last = last.join(counts, on=["office_code", "application_number"])
    lone = pdf[pdf.application_number.isna()].assign(observations=1)
    return pd.concat([last, lone])


def test_current_register_keeps_latest_observation(marks, marks_pd):
    got = reg.current_register(marks.drop("events")).select("id", "observations").toPandas()
    want = latest_by_key(marks_pd)[["id", "observations"]]
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, want.values.tolist()))


def test_search_day_and_page_ranks(spark, marks, marks_pd):
    register = reg.current_register(marks.drop("events"))
    want = latest_by_key(marks_pd)
    day = want.application_date.dropna().value_counts().index[0]
    got = reg.search_day(register, "ApplicationDate", day).orderBy("rank").collect()
    hits = want[want.application_date == day].sort_values(["office_code", "application_number", "id"])
    assert [r.id for r in got] == hits.id.tolist()
    assert [r.rank for r in got] == list(range(1, len(hits) + 1))
    page = reg.result_page(register, "ApplicationDate", day, page=1, size=2).orderBy("rank").collect()
    assert [r.id for r in page] == hits.id.tolist()[:2]
    assert reg.result_page(register, "ApplicationDate", day, page=99, size=50).count() == 0


def test_search_range_is_inclusive_and_empty_when_reversed(marks, marks_pd):
    register = reg.current_register(marks.drop("events"))
    want = latest_by_key(marks_pd)
    lo, hi = dt.date(2020, 1, 1), dt.date(2021, 12, 31)
    got = {r.id for r in reg.search_range(register, "ApplicationDate", lo, hi).collect()}
    assert got == set(want[(want.application_date >= lo) & (want.application_date <= hi)].id)
    assert reg.search_range(register, "ApplicationDate", hi, lo).count() == 0
    with pytest.raises(ValueError):
        reg.search_day(register, "AcceptanceDate", lo)


def test_status_changes_between_consecutive_observations(marks, marks_pd):
    got = sorted((r.to_id, r.from_id) for r in reg.status_changes(marks).collect())
    want = []
    keyed = marks_pd[marks_pd.application_number.notna()].sort_values(["collected_at", "id"])
    for _, g in keyed.groupby(["office_code", "application_number"]):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                a, b = prev.status, r.status
                same = (a is None and b is None) or (a is not None and b is not None and a == b)
                if not same:
                    want.append((r.id, prev.id))
            prev = r
    assert got == sorted(want)


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = global_rank(df, ["k"]).collect()
    assert sorted((r.k, r.rank) for r in ranked) == [(i, i + 1) for i in range(5000)]


def test_class_counts_count_marks_once(spark):
    rows = [
        ("a", [("1", None, "x"), ("1", None, "y")]),
        ("b", [("1", None, "x"), (None, None, "z")]),
        ("c", []),
    ]
    df = spark.createDataFrame(rows, "id string, classifications array<struct<nice_class:string,local_class:string,description:string>>")
    got = {r.nice_class: r.marks for r in reg.class_counts(df).collect()}
    assert got == {"1": 2, None: 1}


def test_grouped_rank_splits_a_hot_group(spark):
    # One group holds most rows; ranks must still run 1..n inside every group.
    df = spark.range(0, 6000, numPartitions=9).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 6000).alias("k"),
    )
    ranked = grouped_rank(df, ["g"], ["k"]).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.k, r.rank))
    for rows in by_group.values():
        rows.sort()
        assert [rank for _, rank in rows] == list(range(1, len(rows) + 1))


def test_paginate_matches_a_window(spark, marks):
    register = reg.current_register(marks.drop("events"))
    got = {(r.id, r.rank, r.page_number, r.position) for r in reg.paginate(register, size=3).collect()}
    pdf = register.select("id", "office_code", "application_number", "application_date").toPandas()
    pdf = pdf[pdf.application_date.notna()].sort_values(["application_date", "office_code", "application_number", "id"])
    pdf["rank"] = pdf.groupby("application_date").cumcount() + 1
    want = {(r.id, r.rank, (r.rank - 1) // 3 + 1, (r.rank - 1) % 3 + 1) for r in pdf.itertuples()}
    assert got == want


def test_agent_workload_counts_each_value_once(spark):
    party = "struct<name:string,identifier:string,address:string,country:string>"
    rows = [
        ("m1", dt.date(2020, 1, 1), [("A", None, None, None), ("B", None, None, None)], [("Agent", "AG1", None, None)],
         [("1", None, "x"), ("2", None, "y")]),
        ("m2", dt.date(2021, 1, 1), [("A", None, None, None)], [("Agent", "AG1", None, None), ("Agent", "AG1", None, None)],
         [("2", None, "y")]),
        ("m3", dt.date(2019, 1, 1), [], [("Other", None, None, None)], []),
    ]
    df = spark.createDataFrame(
        rows,
        f"id string, application_date date, applicants array<{party}>, representatives array<{party}>, "
        "classifications array<struct<nice_class:string,local_class:string,description:string>>",
    )
    got = {(r.name, r.identifier): (r.marks, r.applicants, r.classes, r.latest_filed) for r in reg.agent_workload(df).collect()}
    assert got == {("Agent", "AG1"): (2, 2, 2, dt.date(2021, 1, 1)), ("Other", None): (1, 0, 0, dt.date(2019, 1, 1))}


def test_stale_register_by_age(spark, marks, marks_pd):
    register = reg.current_register(marks.drop("events"))
    got = {r.id: r.age_days for r in reg.stale_register(register, 30).collect()}
    latest = latest_by_key(marks_pd)
    latest = latest[latest.application_number.notna()]
    newest = marks_pd.collected_at.max()
    age = ((newest - latest.collected_at).dt.total_seconds() // 86400).astype(int)
    want = {i: a for i, a in zip(latest.id, age) if a > 30}
    assert got == want


def test_class_trends_count_each_application_once(spark, marks):
    register = reg.current_register(marks.drop("events"))
    got = {(r.nice_class, r.filed_month): r.applications for r in reg.class_trends(register).collect()}
    pdf = register.select("id", "application_date", F.explode("classifications.nice_class").alias("c")).toPandas()
    pdf = pdf[pdf.application_date.notna()].drop_duplicates(["id", "c"])
    pdf["m"] = pdf.application_date.map(lambda d: d.strftime("%Y-%m"))
    want = {(c if c == c else None, m): n for (c, m), n in pdf.groupby(["c", "m"], dropna=False).size().items()}
    assert got == want
