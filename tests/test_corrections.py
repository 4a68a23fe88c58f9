"""Page shapes, addresses and reruns that are rare in a crawl; all pages here are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from trademill.operators.htmlparse import extract_page
from trademill.operators.marks import resolve_href
from trademill.operators.reach import capture_keys
from trademill.operators.register import stale_register
from trademill.operators.specs import extract_with_specs

PAGER = """<tr class="gridview_pager"><td><a href="x('Page$2')">2</a><span>1</span></td></tr>"""


def test_the_error_dialog_gives_the_message():
    page = """<div><div class="modal-header"><h5 class="modal-title">Note</h5></div><div class="modal-body">Please wait</div></div>
    <div><div class="modal-header"><h5 class="modal-title">Error</h5></div><div class="modal-body">No connection</div></div>"""
    out = extract_page(page)
    assert out["error_dialog"] and out["dialog_message"] == "No connection"


def test_a_hidden_detail_tab_keeps_the_pager():
    tab = '<div id="MainContent_divMainTab" style="display:none">x</div>'
    out = extract_page(f"{tab}<table>{PAGER}</table>")
    assert [link["text"] for link in out["pager_links"]] == ["2"] and out["pager_span"] == "1"


def test_status_goes_on_past_a_hidden_fallback():
    def field(style, text):
        return f'<section><p><label id="a_lblStatus">Status</label></p><div style="{style}">{text}</div></section>'

    page = f'<div id="MainContent_divMainTab">{field("display:none", "Old")}{field("", "Registered")}</div>'
    assert extract_page(page)["raw_status"] == "Registered"


def test_dot_steps_of_an_address_are_taken(spark):
    cases = [("../img/a.jpg?x=../y", "https://h/d/img/a.jpg?x=../y"), ("./b.jpg", "https://h/d/e/b.jpg"), ("../../../c", "https://h/c"),
             ("/p/../q", "https://h/q"), ("k..j/f", "https://h/d/e/k..j/f")]
    rows = spark.createDataFrame([(href,) for href, _ in cases], "href string")
    got = rows.select("href", resolve_href(F.col("href"), F.lit("https://h/d/e/page?n=1"))).collect()
    assert dict(map(tuple, got)) == dict(cases)


def test_a_date_range_search_is_matched_by_both_days(spark):
    rows = spark.createDataFrame(
        [("r", "ApplicationDate", "DateRange", "2024-01-01 2024-01-31", dt.datetime(2024, 2, 1), 1)],
        "run_id string, filter_key string, filter_strategy string, filter_value string, captured_at timestamp, page_number int",
    )
    assert "2024-01-01" in capture_keys(rows).first()["unique_key"] and "2024-01-31" in capture_keys(rows).first()["unique_key"]


def test_stale_means_any_time_beyond_the_days(spark):
    newest = dt.datetime(2024, 3, 31, 12)
    seen = [newest, newest - dt.timedelta(days=30, hours=23), newest - dt.timedelta(days=30)]
    rows = spark.createDataFrame(
        [("MY", str(i), str(i), t) for i, t in enumerate(seen)], "office_code string, application_number string, id string, collected_at timestamp"
    )
    assert [(r.id, r.age_days) for r in stale_register(rows, 30).collect()] == [("1", 30)]


def test_every_office_is_extracted_without_a_marker(spark):
    rows = spark.createDataFrame(
        [("n1", 0, None, "XX", "<p>another layout</p>")], "navigation_id string, attempt smallint, position int, office_code string, html string"
    )
    assert extract_with_specs(rows).count() == 1
