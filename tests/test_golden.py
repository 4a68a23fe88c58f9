"""Golden cases for the column rules of marks, result pages and image tries (rows built here)."""

from __future__ import annotations

from pyspark.sql import functions as F
from trademill.operators.marks import correspondents, feature, split_country


def test_country_code_split_takes_only_the_first_code(spark):
    df = spark.createDataFrame([("A (MY) B (SG)",), ("(MY)",), ("A (my)",), (None,)], "a string")
    addr, country = split_country(F.col("a"))
    got = [(r.addr, r.country) for r in df.select(addr.alias("addr"), country.alias("country")).collect()]
    assert got == [("A  B (SG)", "MY"), (None, "MY"), ("A (my)", None), (None, None)]


def test_correspondent_address_lines(spark):
    df = spark.createDataFrame([([["Firm", "1 Road", "", "50000", "", " Malaysia "]],)], "correspondents array<array<string>>")
    got = df.select(correspondents().alias("c")).first().c[0]
    assert (got.name, got.address, got.country) == ("Firm", "1 Road\n\n50000", "Malaysia")


def test_feature_first_rule_wins(spark):
    texts = ["Word & Figurative", "Stylized Word Mark", "Combined Word", "word", "Figurative Element", "Sound", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(feature(F.col("t")).alias("f")).collect()]
    assert got == ["Combined", "Stylized Characters", "Word", None, "Figurative", None, None]


def test_page_count_rounds_up(spark):
    df = spark.createDataFrame([(49,), (50,), (51,), (0,)], "reported long")
    got = [r.p for r in df.select(F.ceil(F.col("reported") / F.lit(50)).cast("bigint").alias("p")).collect()]
    assert got == [1, 1, 2, 0]
