"""Write jobs: reruns store nothing twice, and the register merge is idempotent and order-free."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import norm
from trademill.operators import register as reg
from trademill.plans import jobs, runs, stored_register
from trademill.sources.tables import read_table

CLOCK = "2024-07-01T00:00:00Z"


def test_build_marks_twice_stores_once(spark, tiny, scratch):
    root, js = os.path.join(scratch, "tables"), os.path.join(scratch, "json")
    runs.run_build_marks(spark, tiny, root, js, CLOCK)
    runs.run_build_marks(spark, tiny, root, js, CLOCK)
    marks = spark.read.parquet(os.path.join(root, "marks"))
    want = jobs.build_marks(spark, tiny, CLOCK)
    assert marks.count() == want.count() == marks.select("id").distinct().count()
    rejects = spark.read.parquet(os.path.join(root, "marks_rejects"))
    assert rejects.count() == rejects.select("navigation_id", "attempt", "position").distinct().count()
    copies = spark.read.json(js)
    assert copies.count() == want.count()
    assert {r.day for r in copies.select("day").distinct().collect()} == {
        int(r.d) for r in want.select(F.date_format("id_date", "yyyyMMdd").alias("d")).distinct().collect()
    }


def _latest(spark, path):
    return sorted(tuple(norm(x) for x in r) for r in stored_register.read_register(spark, path).collect())


def test_register_merge_is_idempotent_and_order_free(spark, small, scratch):
    marks = jobs._register_marks(spark, small).select(*stored_register.REGISTER_COLUMNS).cache()
    a = marks.where(F.col("collected_at") < "2024-04-01")
    b = marks.where(F.col("collected_at") >= "2024-04-01")
    one, two = os.path.join(scratch, "reg1"), os.path.join(scratch, "reg2")
    stored_register.merge_register(spark, a, one)
    stored_register.merge_register(spark, b, one)
    stored_register.merge_register(spark, b, one)
    stored_register.merge_register(spark, b, two)
    stored_register.merge_register(spark, a, two)
    want = sorted(tuple(norm(x) for x in r) for r in reg.merged_register(marks).collect())
    assert _latest(spark, one) == want
    assert _latest(spark, two) == want


def test_failure_export_writes_named_files(spark, small, scratch):
    out = os.path.join(scratch, "failures")
    runs.run_export_failures(spark, small, out)
    want = jobs.export_failures(spark, small).collect()
    written = sorted(os.listdir(out)) if os.path.isdir(out) else []
    assert written == sorted(r.file_name for r in want)
    for r in want:
        assert os.path.getsize(os.path.join(out, r.file_name)) == r.bytes


def test_marks_from_stored_parsed_pages_equal_the_direct_build(spark, tiny, scratch):
    from trademill.operators import marks as mk
    from trademill.operators.pages import details_of, results_of, result_positions_of

    dest = os.path.join(scratch, "pages")
    runs.run_parse_pages(spark, tiny, dest)
    runs.run_parse_pages(spark, tiny, dest)
    parsed = spark.read.parquet(dest)
    assert parsed.count() == parsed.select("navigation_id", "attempt", "position").distinct().count()
    from_table = mk.build_marks_of_details(
        details_of(parsed), read_table(spark, tiny, "image_fetches"), read_table(spark, tiny, "artifact_files"),
        read_table(spark, tiny, "domain_suffixes"), CLOCK,
    ).drop("recorded_at")
    direct = jobs.build_marks(spark, tiny, CLOCK).drop("recorded_at")
    assert sorted(map(norm, from_table.collect()), key=repr) == sorted(map(norm, direct.collect()), key=repr)
    hits = result_positions_of(results_of(parsed))
    assert sorted(map(norm, hits.collect()), key=repr) == sorted(map(norm, jobs.result_positions(spark, tiny).collect()), key=repr)
