"""The event-log fold on small event rows built here."""

from __future__ import annotations

import datetime as dt

from trademill.operators import navigations as nav

EVENTS = (
    "run_id string, request_id string, id string, attempt smallint, seq bigint, ts timestamp, kind string, "
    "parent_id string, office_code string, session_id string, method string, url string, label string, "
    "user_data map<string,string>, proxy map<string,string>, request_headers map<string,string>, "
    "response_headers map<string,string>, response_body string, status_code int, remote_address string, "
    "remote_port int, security_details map<string,string>, "
    "error struct<name:string,type:string,message:string,stack:string>, outcome string, title string, "
    "content_location string, screenshot_location string"
)
T0 = dt.datetime(2024, 3, 1, 12, 0, 0, 250000)
NAV_ID = "01HQNCVB7T00GN4X09A60QNJYG"


def ev(seq, kind, attempt=0, ts=None, **kw):
    base = dict(
        run_id="R", request_id="Q", id=NAV_ID, attempt=attempt, seq=seq, ts=ts or T0 + dt.timedelta(seconds=seq), kind=kind,
        parent_id=None, office_code=None, session_id=None, method=None, url=None, label=None, user_data=None, proxy=None,
        request_headers=None, response_headers=None, response_body=None, status_code=None, remote_address=None,
        remote_port=None, security_details=None, error=None, outcome=None, title=None, content_location=None,
        screenshot_location=None,
    )
    base.update(kw)
    return tuple(base[k] for k in [f.split(" ")[0] for f in EVENTS.split(", ") if " " in f and not f.startswith(("name:", "type:", "message:", "stack:"))])


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def suffixes(spark):
    return spark.createDataFrame([("test",), ("gov.test",)], "suffix string")


def test_end_elsewhere_means_redirected(spark):
    # The proxy credentials below are made up for the test.
    start = ev(1, "start", url="https://a.gov.test/a", method="GET",
               user_data={"filterKey": "X", "officeCode": "MY", "parentId": "p"},
               proxy={"host": "h", "port": "1", "user": "u", "password": "secret"})
    land = ev(2, "landing", url="https://a.gov.test/a", status_code=200, remote_port=443, response_headers={"a": "b"})
    zero = ev(3, "landing", url="", status_code=0, remote_port=0, response_headers={})
    end = ev(4, "end", url="https://a.gov.test/b", outcome="Success", title="t")
    rows = [start, land, zero, end, end]
    out = nav.build_navigations(frame(spark, rows), suffixes(spark), "2024-07-01T00:00:00Z").collect()
    assert len(out) == 1
    r = out[0]
    assert r.redirected is True and r.landing_url == "https://a.gov.test/b" and r.status_code == 200
    assert r.remote_port == 443 and r.response_headers == {}
    assert r.request_proxy == {"host": "h", "port": "1", "user": "u"}
    assert r.tags == {"filterKey": "X", "requestId": "Q"}
    assert r.host == "a.gov.test" and r.domain == "a.gov.test"
    assert r.started_at_ms == 250 and r.started_at == dt.datetime(2024, 3, 1, 12, 0, 1)
    assert r.exception_present is False and r.outcome == "Success"


def test_open_attempts_are_left_out(spark):
    rows = [ev(1, "start", url="https://a.gov.test/"), ev(2, "landing", status_code=200)]
    assert nav.build_navigations(frame(spark, rows), suffixes(spark)).count() == 0
    assert nav.navigation_starts(frame(spark, rows), suffixes(spark)).count() == 1


def test_five_failures_with_limit_five(spark):
    rows = []
    for a in range(5):
        rows += [
            ev(10 * a + 1, "start", attempt=a, url="https://a.gov.test/"),
            ev(10 * a + 2, "exception", attempt=a, error=("Error", "ResponseTimeoutError", "slow", None)),
            ev(10 * a + 3, "end", attempt=a, outcome="Retry" if a < 4 else "Failure"),
        ]
    out = sorted(nav.label_attempts(frame(spark, rows), 5).collect(), key=lambda r: r.number)
    assert [r.label for r in out] == ["Retry"] * 4 + ["Failure"]
    assert {r.first_id for r in out} == {NAV_ID}
    backlog = nav.retry_backlog(frame(spark, rows)).collect()
    assert len(backlog) == 1 and backlog[0].attempts == 5 and backlog[0].last_error_type == "ResponseTimeoutError"


def test_collected_urls_keep_order_and_repeats(spark):
    rows = [
        ev(1, "start", url="https://a.gov.test/"),
        ev(3, "url", label="x", url="/2"),
        ev(2, "url", label="x", url="/1"),
        ev(4, "url", label="x", url="/1"),
        ev(4, "url", label="x", url="/1"),
    ]
    out = nav.collect_urls(frame(spark, rows)).first()
    assert [(u.label, u.url) for u in out.collected_urls] == [("x", "/1"), ("x", "/2"), ("x", "/1")]


def test_parent_chains(spark):
    ids = ["01HQNCVB7T00GN4X09A60QNJY" + c for c in "ABCDE"]
    rows = [
        ev(1, "start", id=ids[0]),
        ev(2, "start", id=ids[1], parent_id=ids[0]),
        ev(3, "start", id=ids[2], parent_id=ids[1]),
        ev(4, "start", id=ids[3], parent_id="01UNKNOWN0000000000000000X"),
        ev(5, "start", id=ids[4], parent_id=ids[4]),
    ]
    got = {r.id: (r.root_id, r.depth, r.broken) for r in nav.navigation_roots(frame(spark, rows)).collect()}
    assert got[ids[0]] == (ids[0], 0, False)
    assert got[ids[2]] == (ids[0], 2, False)
    assert got[ids[3]] == (ids[3], 0, True)
    assert got[ids[4]] == (ids[4], 0, True)


def test_attempt_latency_per_day_and_outcome(spark):
    rows = []
    for a, secs in enumerate([10, 20, 30]):
        rows += [
            ev(10 * a + 1, "start", attempt=a, ts=T0 + dt.timedelta(minutes=a)),
            ev(10 * a + 2, "end", attempt=a, outcome="Retry", ts=T0 + dt.timedelta(minutes=a, seconds=secs)),
        ]
    rows.append(ev(99, "start", attempt=5, ts=T0))
    got = nav.attempt_latency(frame(spark, rows)).collect()
    assert len(got) == 1
    assert (got[0].outcome, got[0].attempts, got[0].median_ms) == ("Retry", 3, 20000)


def test_long_chains_and_cycles(spark):
    ids = [f"01HQNCVB7T00GN4X09A60Q{i:04d}" for i in range(40)]
    rows = [ev(1, "start", id=ids[0])]
    rows += [ev(i + 1, "start", id=ids[i], parent_id=ids[i - 1]) for i in range(1, 30)]
    # 30 -> 31 -> 32 -> 30 is a cycle; 33 leads into it; 34 points at 33.
    rows += [ev(31, "start", id=ids[30], parent_id=ids[32]), ev(32, "start", id=ids[31], parent_id=ids[30]),
             ev(33, "start", id=ids[32], parent_id=ids[31]), ev(34, "start", id=ids[33], parent_id=ids[30]),
             ev(35, "start", id=ids[34], parent_id=ids[33])]
    got = {r.id: (r.root_id, r.depth, r.broken) for r in nav.navigation_roots(frame(spark, rows)).collect()}
    assert len(got) == 35
    assert got[ids[29]] == (ids[0], 29, False)
    assert got[ids[7]] == (ids[0], 7, False)
    # From 30: 30 -> 32 -> 31, whose parent 30 was already visited.
    assert got[ids[30]] == (ids[31], 2, True)
    # From 34: 34 -> 33 -> 30 -> 32 -> 31, then 30 again.
    assert got[ids[34]] == (ids[31], 4, True)


def test_roots_match_a_plain_walk(spark, small):
    from trademill.sources.tables import read_table

    events = read_table(spark, small, "navigation_events")
    parents = {r.id: r.parent_id for r in nav.navigation_parents(events).collect()}
    want = {}
    for start in parents:
        cur, depth, seen, broken = start, 0, {start}, False
        while parents.get(cur) is not None:
            nxt = parents[cur]
            if nxt not in parents or nxt in seen:
                broken = True
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        want[start] = (cur, depth, broken)
    got = {r.id: (r.root_id, r.depth, r.broken) for r in nav.navigation_roots(events).collect()}
    assert got == want
