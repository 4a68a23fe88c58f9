"""Golden cases for the column functions, and properties they must keep."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trademill.functions.dates import find_date_in_text, parse_date_text, parse_timestamp_text
from trademill.functions.domains import enrich_domains
from trademill.functions.ids import id_month, id_time, mint_id
from trademill.functions.text import WHITE, WHITE_CHARACTERS, clean, strip_text
from trademill.functions.timeutil import iso_millis, parse_utc_timestamp


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_trims_unicode_space_and_empties(spark):
    got = one_col(spark, ["\n a  b\u00a0", "  ", "\ufeffx\t", None, "\u2003 y \u3000"], clean)
    assert got == ["a  b", None, "x", None, "y"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \t\n\u00a0\ufeff\u2003")), max_size=12))
def test_clean_is_idempotent_and_never_longer(spark, text):
    once = one_col(spark, [text], clean)[0]
    twice = one_col(spark, [once], clean)[0]
    assert once == twice
    assert once is None or len(once) <= len(text)


def test_whole_field_dates(spark):
    got = one_col(spark, ["21 Nov 2024", "N/A", "05/03/2024", " N/A ", "soon", "31/02/2024", "2024-01-02", ""], parse_date_text)
    assert got == [dt.date(2024, 11, 21), None, dt.date(2024, 3, 5), None, None, None, dt.date(2024, 1, 2), None]


def test_timestamp_fields_take_optional_times(spark):
    got = one_col(spark, ["27/09/2020 12:40", "2 Apr 2007 9:26", "2024-01-02 03:04:05", "later"], parse_timestamp_text)
    assert got == [dt.datetime(2020, 9, 27, 12, 40), dt.datetime(2007, 4, 2, 9, 26), dt.datetime(2024, 1, 2, 3, 4, 5), None]


def test_dates_found_in_free_text_roll_over(spark):
    texts = ["2020-01-02 or 5/3/2024", "31/02/2024", "11/21/2024", "soon", "Journal of 05/03/2025", "1 Foo 2024 and 2020-01-02", "7 sep 2023"]
    got = one_col(spark, texts, find_date_in_text)
    assert got == [
        dt.date(2024, 3, 5), dt.date(2024, 3, 2), dt.date(2025, 9, 11), None, dt.date(2025, 3, 5), None, dt.date(2023, 9, 7)
    ]


def test_id_time_and_month(spark):
    got = one_col(spark, ["01JD609G3V" + "0" * 16], id_time)
    assert got == [dt.datetime(2024, 11, 21, 0, 0, 0, 123000)]
    assert one_col(spark, ["01JDZR8NZZ" + "0" * 16, "01JDZR8P00" + "0" * 16], id_month) == [202411, 202412]


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=0, max_value=2**40), st.text(max_size=8))
def test_minted_ids_decode_to_their_time(spark, ms, key):
    df = spark.createDataFrame([(ms, key)], "ms long, k string").select(
        F.timestamp_millis("ms").alias("ts"), "k"
    )
    row = df.select("ts", mint_id(F.col("ts"), F.col("k")).alias("id")).select("ts", "id", id_time(F.col("id")).alias("back")).first()
    assert len(row.id) == 26 and row.back == row.ts


def test_domains_use_longest_suffix(spark):
    urls = spark.createDataFrame(
        [("https://WWW.Ex.gov.my:8443/a",), ("http://192.0.2.1/x",), ("https://gov.my/",), ("https://a.b.unknown/",),
         ("https://user:pw@Shop.Example.co.uk/x",), ("not a url",), (None,)],
        "url string",
    )
    suffixes = spark.createDataFrame([("my",), ("gov.my",), ("co.uk",), ("uk",)], "suffix string")
    got = {r.url: (r.host, r.domain) for r in enrich_domains(urls, "url", suffixes).collect()}
    assert got["https://WWW.Ex.gov.my:8443/a"] == ("www.ex.gov.my", "ex.gov.my")
    assert got["http://192.0.2.1/x"] == ("192.0.2.1", "192.0.2.1")
    assert got["https://gov.my/"] == ("gov.my", "gov.my")
    assert got["https://a.b.unknown/"] == ("a.b.unknown", "a.b.unknown")
    assert got["https://user:pw@Shop.Example.co.uk/x"] == ("shop.example.co.uk", "example.co.uk")
    assert got["not a url"] == (None, None)
    assert got[None] == (None, None)


def test_utc_text_round_trip(spark):
    texts = ["2024-01-19T15:47:19.132Z", "2024-01-19 15:47:19", "2024-01-19T15:47:19Z", "junk", None]
    got = one_col(spark, texts, parse_utc_timestamp)
    assert got[:3] == [dt.datetime(2024, 1, 19, 15, 47, 19, 132000), dt.datetime(2024, 1, 19, 15, 47, 19), dt.datetime(2024, 1, 19, 15, 47, 19)]
    assert got[3:] == [None, None]
    back = one_col(spark, [dt.datetime(2024, 1, 19, 15, 47, 19, 132000)], iso_millis, "timestamp")
    assert back == ["2024-01-19T15:47:19.132Z"]


def test_utc_results_do_not_depend_on_the_session_zone(spark):
    # 4 Nov 2018 01:00-02:00 happens twice in Los Angeles; UTC results must not move.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("4/11/2018 9:09",), ("4/11/2018 8:09",)], "v string")
        out = df.select(
            F.unix_micros(parse_timestamp_text(F.col("v"))).alias("us"),
            iso_millis(parse_timestamp_text(F.col("v"))).alias("iso"),
            parse_date_text(F.col("v")).alias("d"),
        ).collect()
        assert [r.us for r in out] == [1541322540000000, 1541318940000000]
        assert [r.iso for r in out] == ["2018-11-04T09:09:00.000Z", "2018-11-04T08:09:00.000Z"]
        assert [r.d for r in out] == [dt.date(2018, 11, 4)] * 2
        back = df.select(F.unix_micros(parse_utc_timestamp(F.lit("2018-11-04 09:09:00"))).alias("us")).first().us
        assert back == 1541322540000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_every_white_character_is_trimmed_and_no_other(spark):
    letters = [chr(n) for n in range(1, 0x11000) if not 0xD800 <= n < 0xE000]
    texts = spark.createDataFrame(pa.table({"c": letters, "t": [f"{c}{c}a{c}b{c}" for c in letters]}))
    pattern = rf"\A{WHITE}+|{WHITE}+\z"
    assert texts.where(strip_text(F.col("t")) != F.regexp_replace("t", pattern, "")).count() == 0
    assert "".join(r.c for r in texts.where(strip_text(F.col("c")) == "").orderBy("c").collect()) == WHITE_CHARACTERS
    # Trimmed as a list of characters, since a pattern search of every field took most of a mark's time.
    assert "regexp" not in str(clean(F.col("t")))
