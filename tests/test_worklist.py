"""Work-list golden cases on small rows built here (with NULLs, copies and repeated keys)."""

from __future__ import annotations

import datetime as dt

from trademill.operators import worklist as wl

RUNS = (
    "run_id string, started_at timestamp, env string, office_arg string, key_arg string, start_arg string, "
    "end_arg string, case_arg string, scan_date_arg string, local_dir string"
)
REQUESTS = (
    "run_id string, seq bigint, requested_at timestamp, url string, office_code string, filter_key string, "
    "filter_strategy string, start_date date, end_date date, case_number string, page_number int, "
    "parent_id string, unique_key string"
)
T0 = dt.datetime(2024, 11, 21, 10, 0, 0)


def runs(spark, rows):
    full = [(r[0], T0, "production", None, r[1], r[2], r[3], r[4], None, None) for r in rows]
    return spark.createDataFrame(full, RUNS)


def test_sweep_expands_days_times_keys(spark):
    df = runs(spark, [("a", None, "2024-02-28", "2024-03-01", None), ("b", None, "2024-03-01", "2024-02-28", None)])
    out = wl.range_requests(df).collect()
    assert len([r for r in out if r.run_id == "a"]) == 21
    assert not [r for r in out if r.run_id == "b"]
    first = sorted(out, key=lambda r: r.ordinal)[:8]
    assert [r.filter_key for r in first[:7]] == list(wl.DATE_KEYS)
    assert first[7].start_date == dt.date(2024, 2, 29) and first[7].ordinal == 8


def test_run_rules_first_match_wins(spark):
    df = runs(
        spark,
        [
            ("case", " caseNumber ", None, None, " tm1 "),
            ("day", "publicationdate", "2021-05-19", "2021-05-24", None),
            ("sweep", "filingdate", "2020-06-12", "2020-06-12", None),
            ("today", None, None, None, None),
            ("nocase", "casenumber", None, None, "  "),
        ],
    )
    out = wl.plan_run_requests(df).collect()
    by_run = {}
    for r in out:
        by_run.setdefault(r.run_id, []).append(r)
    assert [(r.filter_key, r.filter_strategy, r.case_number, r.unique_key) for r in by_run["case"]] == [
        ("CaseNumber", "Value", "tm1", "MY-CaseNumber-Value-2024-11-21-1")
    ]
    assert [(r.filter_key, r.start_date) for r in by_run["day"]] == [("PublicationDate", dt.date(2021, 5, 19))]
    assert len(by_run["sweep"]) == 7 and len(by_run["today"]) == 7 and len(by_run["nocase"]) == 7
    assert {r.start_date for r in by_run["today"]} == {T0.date()}


def test_unique_key_text(spark):
    rows = [
        ("r", 1, T0, "u", "MY", "ApplicationDate", "Day", dt.date(2024, 11, 21), None, None, 2, None, "k"),
        ("r", 2, T0, "u", "MY", "CaseNumber", "Value", None, None, "TM1", None, None, "k"),
        ("r", 3, T0, "u", " ", "ApplicationDate", "Day", dt.date(2024, 11, 21), None, None, 1, None, "k"),
        ("r", 4, T0, "u", "MY", "PublicationDate", "DateRange", dt.date(2024, 1, 1), dt.date(2024, 1, 31), None, 1, None, "k"),
    ]
    got = {r.seq: r.computed_key for r in wl.key_requests(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert got == {
        1: "MY-ApplicationDate-Day-2024-11-21-2",
        2: "MY-CaseNumber-Value-2024-11-21-1",
        3: None,
        4: "MY-PublicationDate-DateRange-2024-01-01_2024-01-31-1",
    }


def test_dedupe_keeps_both_case_numbers_and_first_copy(spark):
    key = "MY-CaseNumber-Value-2024-11-21-1"
    rows = [
        ("r", 5, T0, "u", "MY", "CaseNumber", "Value", None, None, "TM1", 1, None, key),
        ("r", 5, T0, "u", "MY", "CaseNumber", "Value", None, None, "TM1", 1, None, key),
        ("r", 3, T0, "u", "MY", "CaseNumber", "Value", None, None, "TM1", 1, None, key),
        ("r", 4, T0, "u", "MY", "CaseNumber", "Value", None, None, "TM2", 1, None, key),
        ("r", 6, T0, "u", "MY", "ApplicationDate", "Day", None, None, None, 1, None, None),
        ("r", 7, T0, "u", "MY", "ApplicationDate", "Day", None, None, None, 1, None, None),
    ]
    got = sorted((r.case_number or "", r.seq) for r in wl.dedupe_requests(spark.createDataFrame(rows, REQUESTS)).collect())
    assert got == [("", 6), ("TM1", 3), ("TM2", 4)]


def test_validation_reasons_in_order(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        ("r", 1, T0, "u", None, None, None, None, None, None, None, None, "k"),
        ("r", 2, T0, "u", "MY", "Weekly", "ApplicationDate", d, None, None, None, None, "k"),
        ("r", 3, T0, "u", "MY", " ", "Day", d, None, None, None, None, "k"),
        ("r", 4, T0, "u", "MY", "ApplicationDate", "Day", None, None, None, None, None, "k"),
        ("r", 5, T0, "u", "MY", "ApplicationDate", "DateRange", d, None, None, None, None, "k"),
        ("r", 6, T0, "u", "MY", "CaseNumber", "Value", None, None, "  ", None, None, "k"),
        ("r", 7, T0, "u", "MY", "ApplicationDate", "DateRange", d, d, None, None, None, "k"),
    ]
    got = {r.seq: (r.reject_reason, r.resolved_start, r.resolved_end, r.page_number)
           for r in wl.validate_requests(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert got[1][0] == "missing office_code"
    assert got[2][0] == "missing filter_strategy"
    assert got[3][0] == "missing filter_key"
    assert got[4][0] == "missing filter_value"
    assert got[5][0] == "missing filter_value"
    assert got[6][0] == "missing filter_value"
    assert got[7] == (None, d, d, 1)


def test_sweep_progress_counts_are_consistent(spark, small):
    from trademill.sources.tables import read_table

    runs_df = read_table(spark, small, "crawl_runs")
    got = wl.sweep_progress(runs_df, read_table(spark, small, "captures")).collect()
    seeds = {}
    for r in wl.range_requests(runs_df).collect():
        seeds[r.run_id] = seeds.get(r.run_id, 0) + 1
    assert {r.run_id: r.seeds for r in got} == seeds
    for r in got:
        assert 0 <= r.complete <= r.searched <= r.seeds
