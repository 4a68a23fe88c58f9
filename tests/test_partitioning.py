"""Results do not depend on how the input is split or how many shuffle partitions are used."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from compare import norm
from trademill.functions.ids import id_time
from trademill.operators import navigations as nav
from trademill.operators import register as reg
from trademill.operators import worklist as wl
from trademill.operators.marks import page_marks
from trademill.sources.tables import read_table


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", ["navigations", "requests", "register", "changes"])
def test_same_rows_for_any_split(spark, small, job):
    def run(table, parts):
        df = read_table(spark, small, table)
        return df.repartition(parts) if parts else df

    def build(parts):
        if job == "navigations":
            return nav.build_navigations(run("navigation_events", parts), read_table(spark, small, "domain_suffixes"), "2024-07-01T00:00:00Z")
        if job == "requests":
            return wl.dedupe_requests(run("requests", parts))
        marks = page_marks(run("captures", parts)).drop("image_url", "image_name", "scrape", "tags")
        marks = marks.withColumn("collected_at", id_time(F.col("id")))
        if job == "register":
            return reg.current_register(marks)
        return reg.status_changes(marks)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(build(None))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        many = _rows(build(5))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
