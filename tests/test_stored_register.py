"""The stored register against plain Python: history, compaction, reports and agents; all marks are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

from pyspark.sql import functions as F

from compare import spark_rows
from trademill.functions.ids import mint_id
from trademill.operators import register as reg
from trademill.operators.archive import archived_details, rebuilt_marks, rejected_pages
from trademill.plans import jobs
from trademill.plans import stored_register as stored
from trademill.sources.tables import read_table

START = dt.datetime(2024, 3, 1, 22)


def observations(spark, n=300, seed=5):
    """Visits to a few applications, often several at one moment, with values that come and go."""
    pick = random.Random(seed)
    rows = [
        (
            pick.choice(["MY", None]), pick.choice(["A1", "A1", "A1", "B2", None]), f"{i:04}", None,
            START + dt.timedelta(hours=pick.randrange(200)), f"name {i}", pick.choice(["Filed", "Filed", "Registered", None]),
            pick.choice([None, "R1"]), None,
        )
        for i in range(n)
    ]
    schema = (
        "office_code string, application_number string, n string, path string, collected_at timestamp, name string, "
        "status string, registration_number string, expiry_date date"
    )
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("id", mint_id(F.col("collected_at"), F.col("n"))).drop("n")


def periods(rows) -> list[tuple]:
    """Period rows worked out one observation at a time."""
    out = []
    named = sorted((r for r in rows if r.application_number), key=lambda r: (str(r.office_code), r.application_number, r.collected_at, r.id))
    for key, visits in groupby(named, key=lambda r: (r.office_code, r.application_number)):
        moments = {r.collected_at: (r.status, r.registration_number, r.expiry_date) for r in visits}
        runs = []
        for at, value in moments.items():
            if runs and runs[-1][1] == value:
                runs[-1][2] += 1
            else:
                runs.append([at, value, 1])
        ends = [r[0] for r in runs[1:]] + [None]
        out += [(*key, at, end, *value, n) for (at, value, n), end in zip(runs, ends)]
    return sorted(out, key=repr)


def test_history_takes_late_and_repeated_deliveries(spark, scratch):
    rows = observations(spark).cache()
    early = rows.where(F.col("collected_at") < START + dt.timedelta(hours=90))
    late = rows.where(F.col("collected_at") >= START + dt.timedelta(hours=70))
    for delivery in (late, early, late):
        stored.add_history(spark, delivery, scratch)
    assert spark_rows(stored.read_history(spark, scratch)) == periods(rows.collect())


def test_compacted_register_reads_and_merges_alike(spark, scratch):
    rows = observations(spark).cache()
    old, new = rows.where("name < 'name 2'"), rows.where("name >= 'name 2'")
    full, small, again = (os.path.join(scratch, n) for n in ("full", "small", "again"))
    stored.merge_register(spark, old, full)
    before = spark_rows(stored.read_register(spark, full))
    stored.compact_register(spark, full, small)
    stored.merge_register(spark, old, small)
    assert spark_rows(stored.read_register(spark, small)) == before
    stored.merge_register(spark, new, small)
    stored.compact_register(spark, small, again)
    want = spark_rows(reg.merged_register(rows))
    assert spark_rows(stored.read_register(spark, small)) == spark_rows(stored.read_register(spark, again)) == want
    assert spark.read.parquet(again).where("kind = 'state'").count() == len(want)


def test_reports_count_a_mark_once_an_item(spark):
    marks = spark.createDataFrame(
        [
            ("MY", "A", "1", START, dt.date(2020, 5, 1), "Word", [("9",), ("9",), ("25",), (None,)], [{"publication_status": "Filed"}], [("MY",), ("SG",)]),
            ("MY", "B", "2", START, dt.date(2021, 5, 1), None, [("9",)], [{}], [(None,)]),
            ("MY", "C", "3", START, None, "Word", [], [], None),
        ],
        "office_code string, application_number string, id string, collected_at timestamp, application_date date, feature string, "
        "classifications array<struct<nice_class:string>>, events array<map<string,string>>, applicants array<struct<country:string>>",
    )
    may20, may21 = dt.date(2020, 5, 1), dt.date(2021, 5, 1)
    got = {(r.report, r.item): (r.marks, r.latest_filing) for r in reg.standing_reports(marks).collect()}
    assert got == {
        ("class", "9"): (2, may21), ("class", "25"): (1, may20), ("class", None): (1, None),
        ("feature", "Word"): (2, may20), ("feature", None): (1, may21),
        ("status", "Filed"): (1, may20), ("status", None): (2, may21),
        ("applicant_country", "MY"): (1, may20), ("applicant_country", "SG"): (1, may20), ("applicant_country", None): (2, may21),
        ("filing_year", "2020"): (1, may20), ("filing_year", "2021"): (1, may21), ("filing_year", None): (1, None),
    }


def test_reports_do_not_depend_on_the_order_of_deliveries(spark, tiny, scratch):
    marks = jobs._imported_marks(spark, tiny).cache()
    other = marks.withColumn("path", F.lit("~later")).withColumn("feature", F.lit("Word"))
    results = []
    for name, deliveries in (("a", (marks, other, marks)), ("b", (other, marks))):
        for delivery in deliveries:
            stored.add_marks(delivery, f"{scratch}/{name}/marks")
            stored.refresh_reports(spark, f"{scratch}/{name}/marks", f"{scratch}/{name}/reports")
        results.append(spark_rows(stored.read_reports(spark, f"{scratch}/{name}/reports")))
    assert results[0] == results[1]
    assert ("feature", "Word") in {r[:2] for r in results[0]} and len([r for r in results[0] if r[0] == "feature"]) == 1


def test_agents_are_compared_as_sets(spark):
    visits = [
        [("K1", "Kim")], [("K1", "Kim & Co"), ("K1", "Kim")], [("K1", "Kim"), (None, "Lee")], [(None, "Lee"), ("K1", None)], None,
        [(None, None)], [(None, "Lee")],
    ]
    rows = [("MY", "A", str(i), START + dt.timedelta(hours=i), v) for i, v in enumerate(visits)]
    marks = spark.createDataFrame(
        rows,
        "office_code string, application_number string, id string, collected_at timestamp, "
        "representatives array<struct<identifier:string,name:string>>",
    )
    got = [(r.from_id, r.to_id, r.from_agents, r.to_agents) for r in reg.agent_changes(marks).orderBy("to_id").collect()]
    assert got == [("1", "2", ["K1"], ["K1", "Lee"]), ("3", "4", ["K1", "Lee"], []), ("5", "6", [], ["Lee"])]


def test_an_archived_page_gives_its_capture_s_values(spark, tiny):
    captures = read_table(spark, tiny, "captures").where("html IS NOT NULL").dropDuplicates(["navigation_id"]).cache()
    name = F.concat(F.lit("blobs/test/20240101/"), "navigation_id", F.lit("/"), "navigation_id", F.lit("_content.html"))
    # An invalid byte at the end of each page.
    page = F.concat(F.encode("html", "UTF-8"), F.unhex(F.lit("FF")))
    files = captures.select(name.alias("path"), page.alias("content"), F.length(page).alias("length"), F.col("captured_at").alias("modificationTime"))
    details = archived_details(files)
    fields = ["application_number", "name", "status_raw", "application_date", "applicants", "representatives", "classifications"]
    want = jobs.mk.page_marks(captures).select(F.col("navigation_id").alias("owner_id"), *fields)
    got = rebuilt_marks(details)
    assert spark_rows(got.select("owner_id", *fields)) == spark_rows(want) != []
    assert {r.env for r in got.collect()} == {"test"}
    assert rejected_pages(details).count() == jobs.mk.rejects_of_details(jobs.pg.detail_pages(captures)).count()
