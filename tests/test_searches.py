"""Search jobs and joins against rows worked out by hand; the pages and rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_navigations import ev, frame
from test_worklist import REQUESTS
from trademill.operators import register as reg
from trademill.operators import worklist as wl
from trademill.operators.marks import histories, parties
from trademill.operators.navigations import mark_lineage
from trademill.operators.reach import reachable_requests

DAY = "2024-01-05T00:00:00.000Z"
KEY = "MY-ApplicationDate-Day-2024-01-05-"
T0 = dt.datetime(2024, 2, 1, 9)
CAPTURES = (
    "run_id string, request_seq bigint, navigation_id string, attempt smallint, captured_at timestamp, office_code string, "
    "filter_key string, filter_strategy string, filter_value string, page_number int, position int, url string, html string, "
    "screenshot binary"
)


def listing(total: int, cases: list[str], current: int, linked: list[int]) -> str:
    rows = "".join(f'<tr><td>{i}</td><td><a id="MainContent_lnkBtnCaseBrowser_{i}">{c}</a></td></tr>' for i, c in enumerate(cases))
    links = "".join(f"""<td><a href="x('Page${n}')">{n}</a></td>""" for n in linked)
    return (
        f'<div id="MainContent_hdrNbItems"><h4>Search results: {total} record(s) found</h4></div>'
        f'<table id="MainContent_gvResults"><tr><th>No</th></tr>{rows}'
        f'<tr class="gridview_pager"><td><table><tr>{links}<td><span>{current}</span></td></tr></table></td></tr></table>'
    )


@pytest.fixture(scope="module")
def captures(spark):
    """A search over three pages: the first seen twice, the second once, the third never; and a mark opened from the first."""
    detail = '<div id="MainContent_divMainTab"><span id="a_txtAppNr">TM1</span></div>'

    def row(nav, minute, page, position, html):
        at = T0 + dt.timedelta(minutes=minute)
        return ("R", 1, nav, 0, at, "MY", "ApplicationDate", "Day", DAY, page, position, "https://h/s", html, None)

    rows = [
        row("A", 0, None, None, listing(118, ["TM1"], 1, [2])),
        row("B", 5, 1, None, listing(120, ["TM1", "TM2", "TM2"], 1, [2, 3])),
        row("B", 5, 1, 1, detail),
        row("C", 6, 2, None, listing(121, ["TM3"], 2, [1, 3])),
    ]
    return spark.createDataFrame([*rows, rows[0]], CAPTURES)


@pytest.fixture(scope="module")
def requests(spark):
    """The search's seed, the same once more, and a case lookup."""
    day = dt.date(2024, 1, 5)
    rows = [
        ("R", 1, T0, "https://h/s", "MY", "ApplicationDate", "Day", day, None, None, None, None, KEY + "1"),
        ("R", 2, T0, "https://h/s", "MY", "ApplicationDate", "Day", day, None, None, 1, None, KEY + "1"),
        ("R", 3, T0, "https://h/s", "MY", "CaseNumber", "Value", None, None, "TM9", 1, None, "MY-CaseNumber-Value-2024-02-01-1"),
    ]
    return spark.createDataFrame(rows, REQUESTS)


def test_totals_take_the_latest_page_and_the_largest_count(captures):
    r = wl.result_totals(captures).collect()
    assert [(x.filter_value, x.reported, x.page_count, x.listed, x.pages_seen) for x in r] == [(DAY, 121, 3, 4, 2)]  # a case listed twice is two hits
    r = wl.search_completeness(captures).collect()
    assert [(x.reported, x.extracted, x.missing, x.complete) for x in r] == [(121, 1, 120, False)]


def test_coverage_of_a_day_search(captures):
    r = wl.coverage_records(captures).first()
    day = dt.date(2024, 1, 5)
    assert (r.source, r.records_count, r.earliest_date, r.latest_date, r.navigation_id) == ("search:ApplicationDate", 121, day, day, "B")


def test_linked_pages_become_requests_unless_seen_or_done(spark, captures, requests):
    children = wl.child_requests(captures)
    assert sorted((r.parent_id, r.page_number, r.unique_key) for r in children.collect()) == [
        ("A", 2, KEY + "2"), ("B", 2, KEY + "2"), ("B", 3, KEY + "3"), ("C", 1, KEY + "1"), ("C", 3, KEY + "3"),
    ]
    unseen = wl.unseen_requests(children, requests)
    assert sorted((r.parent_id, r.page_number) for r in unseen.collect()) == [("A", 2), ("B", 3)]
    search = {"filterKey": "ApplicationDate", "filterStrategy": "Day", "filterValue": DAY}
    events = frame(spark, [
        ev(0, "start", user_data=search), ev(1, "end", outcome="Success"),
        ev(0, "start", attempt=1, user_data=search | {"pageNumber": "2"}), ev(1, "end", attempt=1, outcome="Failure"),
    ])
    todo = wl.next_work_list(requests, children, events).collect()
    assert sorted((r.page_number, r.case_number, r.parent_id) for r in todo) == [(1, "TM9", None), (2, None, "A"), (3, None, "B")]


def test_pages_reached_from_the_seeds(captures, requests):
    got = {r.unique_key: (r.depth, r.page_number, r.fetched) for r in reachable_requests(requests, captures).collect()}
    assert got == {
        KEY + "1": (0, 1, True), KEY + "2": (1, 2, True), KEY + "3": (1, 3, False), "MY-CaseNumber-Value-2024-02-01-1": (0, 1, False),
    }


def test_a_mark_comes_from_the_attempt_that_spans_its_time(spark):
    from trademill.functions.ids import mint_id

    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    times = spark.createDataFrame([("in", at(5)), ("both", at(10)), ("late", at(30))], "navigation_id string, t timestamp")
    marks = times.select(mint_id(F.col("t"), F.col("navigation_id")).alias("id"), F.lit("N").alias("navigation_id"), F.col("navigation_id").alias("case"))
    tries = spark.createDataFrame(
        [("N", 0, "P0", at(0), 0, at(10), 0), ("N", 1, "P1", at(10), 0, at(20), 0)],
        "id string, attempt smallint, parent_id string, started_at timestamp, started_at_ms int, ended_at timestamp, ended_at_ms int",
    )
    found = mark_lineage(marks, tries).join(marks.select(F.col("id").alias("mark_id"), "case"), "mark_id")
    assert {r.case: (r.attempt, r.parent_id) for r in found.collect()} == {"in": (0, "P0"), "both": (1, "P1"), "late": (None, None)}


def test_grid_rows_become_representatives_and_histories(spark):
    df = spark.createDataFrame(
        [([["Agent Ltd", "AG7", "1 Road (MY)"]], [["21 Nov 2024", "Filing", "Received", "J1", "05 Mar 2025"], ["", "", "", "", ""]])],
        "representatives array<array<string>>, histories array<array<string>>",
    )
    r = df.select(parties("representatives", with_identifier=True).alias("r"), histories().alias("h")).first()
    assert [(x.name, x.identifier, x.address, x.country) for x in r.r] == [("Agent Ltd", "AG7", "1 Road", "MY")]
    assert (r.h[0].type, r.h[0].description, r.h[0].publication_id) == ("Filing", "Received", "J1")
    assert (r.h[0].timestamp.date(), r.h[0].publication_date) == (dt.date(2024, 11, 21), dt.date(2025, 3, 5))


def test_reports_on_a_small_register(spark):
    def mark(i, number, filed, feature, owners, classes, state="ok"):
        return (str(i), "MY", number, f"mark {i}", T0 + dt.timedelta(days=i), filed, feature, owners, [(c,) for c in classes], state)

    first, second = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    rows = [
        mark(1, "TM1", first, "Word", [("Ann", "MY"), ("Bob", None)], ["1", "2"], "no_fetch"), mark(2, "TM1", first, "Word", [("Ann", "MY")], ["1", "3"]),
        mark(3, "TM2", second, "Word", [("Ann", "MY"), ("Ann", "SG")], ["3"]), mark(4, "TM3", None, None, [], []),
        mark(5, "TM4", dt.date(2022, 1, 1), "Word", [("Ann", "MY")], [None], "pending"),
    ]
    marks = spark.createDataFrame(
        rows,
        "id string, office_code string, application_number string, name string, collected_at timestamp, application_date date, feature string, "
        "applicants array<struct<name:string,country:string>>, classifications array<struct<nice_class:string>>, image_state string",
    )
    register = reg.current_register(marks)
    assert [r.id for r in reg.search_case(register, " TM1 ").collect()] == ["2"] and reg.search_case(register, "tm1").count() == 0
    cover = reg.compute_coverage(register).first()
    assert (cover.records_count, cover.earliest_date, cover.latest_date, cover.updated_at) == (3, dt.date(2022, 1, 1), second, T0 + dt.timedelta(days=5))
    held = {(r.name, r.country): (r.marks, r.classes, r.first_filed) for r in reg.applicant_portfolios(register).collect()}
    assert held == {("Ann", "MY"): (3, 2, dt.date(2022, 1, 1)), ("Ann", "SG"): (1, 1, second)}
    assert [tuple(r) for r in reg.filings_by_feature_country(register).collect()] == [("Word", "MY", 2)]
    images = {r.filed_month: (r.marks, r.ok, r.pending, r.no_fetch) for r in reg.image_coverage(marks).collect()}
    assert images == {"2023-05": (1, 1, 0, 0), "2023-06": (1, 1, 0, 0), None: (1, 1, 0, 0), "2022-01": (1, 0, 1, 0)}
