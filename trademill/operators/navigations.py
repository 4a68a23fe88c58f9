"""The browser's event log folded into navigations: one row per attempt at one request.

Every field comes from a single ``groupBy(id, attempt)`` over the events: ``min_by`` /
``max_by`` ordered by ``seq`` pick the start, the truthy landing values, the end and the last
exception, and the labelled URLs are a ``collect_set`` of ``(seq, label, url)`` sorted by
``seq``. All of these ignore exact replayed copies (rows equal in ``seq``), so the log needs
no separate de-duplication shuffle. The per-attempt views (starts, landings, endings,
exceptions, URLs) are projections of that one fold; Catalyst prunes the aggregates a view
does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trademill.functions.domains import add_domain, url_host
from trademill.functions.ids import id_day, id_month
from trademill.functions.timeutil import utc_date

ATTEMPT_KEY = ["id", "attempt"]
# Proxy entries a navigation may keep; a proxy password is never stored.
PROXY_KEYS = ("host", "port", "user")
# Request-data entries that are not search tags.
NON_TAG_KEYS = ("officeCode", "parentId", "navigation", "requestId")
# Typed response errors and the kind each one reports.
RESPONSE_ERROR_KINDS = {
    "ResponseTimeoutError": "timeout",
    "ResponseStatusError": "status",
    "ResponseBodyError": "body",
}
DEFAULT_MAX_ATTEMPTS = 5


def _keyed(events: DataFrame) -> DataFrame:
    return events.withColumn("attempt", F.coalesce(F.col("attempt"), F.lit(0)).cast("smallint"))


def _kind_seq(kind: str, cond: Column | None = None) -> Column:
    c = F.col("kind") == kind
    if cond is not None:
        c = c & cond
    return F.when(c, F.col("seq"))


def fold_attempts(events: DataFrame) -> DataFrame:
    """One row per (id, attempt) with any event: the raw folded fields of the attempt."""
    ev = _keyed(events)
    start = _kind_seq("start")
    end = _kind_seq("end")

    def land(cond: Column) -> Column:
        return _kind_seq("landing", cond)

    exc = _kind_seq("exception")
    url_ev = F.when(F.col("kind") == "url", F.struct("seq", "label", "url"))
    return ev.groupBy(*ATTEMPT_KEY).agg(
        F.max(F.col("kind") == "start").alias("has_start"),
        F.min(start).alias("start_seq"),
        F.max(F.col("kind") == "end").alias("has_end"),
        F.max(F.col("kind") == "exception").alias("exception_present"),
        F.min_by(
            F.struct(
                "run_id", "request_id", "ts", "parent_id", "session_id", "method", "url", "office_code",
                "request_headers", "proxy", "user_data",
            ),
            start,
        ).alias("s"),
        F.max_by(F.col("status_code"), land(F.col("status_code").isNotNull() & (F.col("status_code") != 0))).alias(
            "landing_status"
        ),
        F.max_by(F.col("remote_port"), land(F.col("remote_port").isNotNull() & (F.col("remote_port") != 0))).alias(
            "landing_port"
        ),
        F.max_by(F.col("remote_address"), land(F.coalesce(F.col("remote_address"), F.lit("")) != "")).alias(
            "landing_address"
        ),
        F.max_by(F.col("url"), land(F.coalesce(F.col("url"), F.lit("")) != "")).alias("landing_url0"),
        F.max_by(F.col("response_headers"), land(F.col("response_headers").isNotNull())).alias("landing_headers"),
        F.max_by(F.col("security_details"), land(F.col("security_details").isNotNull())).alias("landing_tls"),
        F.min_by(
            F.struct("ts", "outcome", "url", "title", "content_location", "screenshot_location"), end
        ).alias("e"),
        F.max_by(F.struct("error", "status_code", "response_body", "seq"), exc).alias("x"),
        F.collect_set(url_ev).alias("url_events"),
    )


def _second(ts: Column) -> Column:
    """The whole second of an instant (epoch arithmetic, independent of the session zone)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))


def _millis(ts: Column) -> Column:
    return F.pmod(F.unix_millis(ts), F.lit(1000)).cast("int")


def _request_proxy(proxy: Column) -> Column:
    return F.map_filter(proxy, lambda k, v: k.isin(*PROXY_KEYS))


def _tags(user_data: Column, request_id: Column) -> Column:
    kept = F.map_filter(F.coalesce(user_data, F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(*NON_TAG_KEYS))
    return F.map_concat(kept, F.create_map(F.lit("requestId"), request_id))


def _collected(url_events: Column) -> Column:
    ordered = F.array_sort(F.coalesce(url_events, F.array()))
    return F.transform(ordered, lambda u: F.struct(u["label"].alias("label"), u["url"].alias("url")))


def attempt_fields(folded: DataFrame) -> DataFrame:
    """Typed navigation fields from the fold (no domains yet)."""
    s, e, x = F.col("s"), F.col("e"), F.col("x")
    landing_url0 = F.col("landing_url0")
    end_moves = e["url"].isNotNull() & ~e["url"].eqNullSafe(landing_url0)
    final_url = F.when(F.col("has_end") & end_moves, e["url"]).otherwise(landing_url0)
    return folded.select(
        *ATTEMPT_KEY,
        "has_start",
        "has_end",
        "start_seq",
        s["run_id"].alias("run_id"),
        s["request_id"].alias("request_id"),
        s["parent_id"].alias("parent_id"),
        e["outcome"].alias("outcome"),
        _second(s["ts"]).alias("started_at"),
        _millis(s["ts"]).alias("started_at_ms"),
        s["ts"].alias("start_ts"),
        _second(e["ts"]).alias("ended_at"),
        _millis(e["ts"]).alias("ended_at_ms"),
        e["ts"].alias("end_ts"),
        s["session_id"].alias("session_id"),
        s["url"].alias("url"),
        s["method"].alias("method"),
        s["request_headers"].alias("request_headers"),
        _request_proxy(s["proxy"]).alias("request_proxy"),
        F.lit(None).cast("map<string,string>").alias("upstream_proxy"),
        F.col("landing_address").alias("remote_address"),
        F.col("landing_port").alias("remote_port"),
        F.col("landing_tls").alias("security_details"),
        F.col("landing_status").alias("status_code"),
        landing_url0.alias("landing_url0"),
        final_url.alias("landing_url"),
        (final_url.isNotNull() & ~final_url.eqNullSafe(s["url"])).alias("redirected"),
        (landing_url0.isNotNull() & ~landing_url0.eqNullSafe(s["url"])).alias("landing_redirected"),
        F.col("landing_headers").alias("response_headers"),
        e["title"].alias("title"),
        e["content_location"].alias("content_location"),
        e["screenshot_location"].alias("screenshot_location"),
        _collected(F.col("url_events")).alias("collected_urls"),
        s["office_code"].alias("office_code"),
        _tags(s["user_data"], s["request_id"]).alias("tags"),
        s["user_data"].alias("user_data"),
        F.coalesce(F.col("exception_present"), F.lit(False)).alias("exception_present"),
        x["error"]["name"].alias("exception_name"),
        x["error"]["type"].alias("exception_type"),
        x["error"]["message"].alias("exception_message"),
        x["error"]["stack"].alias("exception_stack_trace"),
    )


def with_domains(df: DataFrame, suffixes: DataFrame, url_col: str, host_out: str, domain_out: str) -> DataFrame:
    return add_domain(df.withColumn(host_out, url_host(F.col(url_col))), host_out, suffixes, domain_out)


# --- per-attempt views ---------------------------------------------------------------------


def navigation_starts(events: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Opening fields of each attempt with a start event."""
    f = attempt_fields(fold_attempts(events)).where("has_start")
    f = with_domains(f, suffixes, "url", "host", "domain")
    return f.select(
        *ATTEMPT_KEY, "parent_id", "session_id", "method", "url", "host", "domain", "office_code",
        "request_headers", "request_proxy", "tags", "started_at", "started_at_ms",
    )


def navigation_landings(events: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Folded landing fields of each attempt with a start event."""
    f = attempt_fields(fold_attempts(events)).where("has_start")
    f = with_domains(f, suffixes, "landing_url0", "landing_host", "landing_domain")
    return f.select(
        *ATTEMPT_KEY, "status_code", "response_headers", "remote_address", "remote_port", "security_details",
        F.col("landing_url0").alias("landing_url"), "landing_host", "landing_domain",
        F.col("landing_redirected").alias("redirected"),
    )


def navigation_endings(events: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Outcome, end time, title, artifact keys and final address of each attempt with an end event."""
    f = attempt_fields(fold_attempts(events)).where("has_end")
    f = with_domains(f, suffixes, "landing_url", "landing_host", "landing_domain")
    return f.select(
        *ATTEMPT_KEY, "outcome", "ended_at", "ended_at_ms", "title", "content_location", "screenshot_location",
        "landing_url", "landing_host", "landing_domain", "redirected",
    )


def navigation_exceptions(events: DataFrame) -> DataFrame:
    """Whether each attempt raised an exception, with the last one's fields."""
    f = attempt_fields(fold_attempts(events))
    return f.select(
        *ATTEMPT_KEY, "exception_present", "exception_name", "exception_type", "exception_message",
        "exception_stack_trace",
    )


def collect_urls(events: DataFrame) -> DataFrame:
    """Each started attempt's labelled URLs in event order, duplicates kept."""
    f = attempt_fields(fold_attempts(events)).where("has_start")
    return f.select(*ATTEMPT_KEY, "collected_urls")


NAVIGATION_COLUMNS = [
    "id", "attempt", "parent_id", "outcome", "started_at", "started_at_ms", "ended_at", "ended_at_ms",
    "session_id", "domain", "host", "url", "method", "request_headers", "request_proxy", "upstream_proxy",
    "remote_address", "remote_port", "security_details", "status_code", "redirected", "response_headers",
    "landing_domain", "landing_host", "landing_url", "title", "content_location", "screenshot_location",
    "collected_urls", "office_code", "tags", "exception_present", "exception_name", "exception_type",
    "exception_message", "exception_stack_trace", "id_date", "recorded_at",
]


def build_navigations(events: DataFrame, suffixes: DataFrame, clock=None) -> DataFrame:
    """The 38-column navigations table (plus ``id_month``): one row per attempt with an end event."""
    from trademill.operators.marks import clock_literal

    f = attempt_fields(fold_attempts(events)).where("has_end")
    f = with_domains(f, suffixes, "url", "host", "domain")
    f = with_domains(f, suffixes, "landing_url", "landing_host", "landing_domain")
    f = f.withColumns(
        {
            "outcome": F.coalesce(F.col("outcome"), F.lit("")),
            "domain": F.coalesce(F.col("domain"), F.lit("")),
            "host": F.coalesce(F.col("host"), F.lit("")),
            "url": F.coalesce(F.col("url"), F.lit("")),
            "method": F.coalesce(F.col("method"), F.lit("")),
            "id_date": id_day(F.col("id")),
            "recorded_at": clock_literal(clock),
            "id_month": id_month(F.col("id")),
        }
    )
    return f.select(*NAVIGATION_COLUMNS, "id_month")


# --- attempts of requests ------------------------------------------------------------------


def label_attempts(events: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Number each request's attempts from 0 in start order and label them with the retry limit.

    The window is per request, and a request has at most a few attempts.
    """
    f = attempt_fields(fold_attempts(events)).where("has_start")
    w = Window.partitionBy("run_id", "request_id").orderBy("start_ts", "start_seq")
    number = (F.row_number().over(w) - 1).cast("int")
    first_id = F.first("id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    failed = F.col("outcome").isin("Retry", "Failure") | F.col("exception_present")
    label = (
        F.when(~F.col("has_end"), F.lit(None).cast("string"))
        .when(F.col("outcome") == "Success", "Success")
        .when(failed & (F.col("number") < max_attempts - 1), "Retry")
        .when(failed, "Failure")
    )
    return f.select("run_id", "request_id", number.alias("number"), first_id.alias("first_id"), "attempt",
                    "outcome", "has_end", "exception_present").select(
        "run_id", "request_id", "number", "first_id", "attempt", label.alias("label")
    )


def retry_backlog(events: DataFrame) -> DataFrame:
    """Requests whose last started attempt ended in Failure, with the last error and the request."""
    f = attempt_fields(fold_attempts(events)).where("has_start")
    per_request = f.groupBy("run_id", "request_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max_by(
            F.struct("id", "attempt", "outcome", "exception_type", "exception_message", "url", "user_data"),
            F.col("attempt"),
        ).alias("last"),
    )
    return per_request.where(F.col("last.outcome") == "Failure").select(
        "run_id", "request_id", F.col("last.id").alias("id"), F.col("attempts").cast("bigint").alias("attempts"),
        F.col("last.exception_type").alias("last_error_type"), F.col("last.exception_message").alias("last_error_message"),
        F.col("last.url").alias("url"), F.col("last.user_data").alias("user_data"),
    )


def crawl_health(events: DataFrame) -> DataFrame:
    """Daily report: attempts by outcome, open attempts, requests, failed requests, top error."""
    f = attempt_fields(fold_attempts(events)).where("has_start").withColumn("day", utc_date(F.col("start_ts")))
    last = f.groupBy("run_id", "request_id").agg(F.max_by("outcome", "attempt").alias("last_outcome"))
    f = f.join(last, ["run_id", "request_id"], "left")
    days = f.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "Success", 1)).alias("success"),
        F.count(F.when(F.col("outcome") == "Retry", 1)).alias("retry"),
        F.count(F.when(F.col("outcome") == "Failure", 1)).alias("failure"),
        F.count(F.when(~F.col("has_end"), 1)).alias("open_attempts"),
        F.count_distinct("run_id", "request_id").alias("requests"),
        F.count_distinct(F.when(F.col("last_outcome") == "Failure", F.struct("run_id", "request_id"))).alias(
            "failed_requests"
        ),
    )
    exc = (
        _keyed(events)
        .where((F.col("kind") == "exception") & F.col("error.type").isNotNull())
        .select(utc_date(F.col("ts")).alias("day"), F.col("error.type").alias("type"), "seq")
        .groupBy("day", "type")
        .agg(F.count_distinct("seq").alias("n"))
        .groupBy("day")
        .agg(F.min_by("type", F.struct((-F.col("n")).alias("n"), F.col("type").alias("t"))).alias("top_error"))
    )
    out = days.join(exc, "day", "left")
    return out.select(
        "day", *[F.col(c).cast("bigint").alias(c) for c in
                 ("attempts", "success", "retry", "failure", "open_attempts", "requests", "failed_requests")],
        "top_error",
    )


def response_errors(events: DataFrame) -> DataFrame:
    """Typed response errors with request context and, except for timeouts, response context."""
    ev = _keyed(events)
    kinds = F.create_map(*[x for k, v in RESPONSE_ERROR_KINDS.items() for x in (F.lit(k), F.lit(v))])
    errs = ev.where((F.col("kind") == "exception") & F.col("error.type").isin(*RESPONSE_ERROR_KINDS)).select(
        "seq", *ATTEMPT_KEY, F.element_at(kinds, F.col("error.type")).alias("kind"),
        F.col("error.message").alias("message"), F.col("status_code").alias("ev_status"),
        F.col("response_body").alias("ev_body"),
    ).dropDuplicates(["seq"])
    ctx = attempt_fields(fold_attempts(events)).select(
        *ATTEMPT_KEY, F.col("method").alias("req_method"), F.col("url").alias("req_url"),
        F.col("status_code").alias("land_status"), F.col("response_headers").alias("land_headers"),
    )
    j = errs.join(ctx, ATTEMPT_KEY, "left")
    timeout = F.col("kind") == "timeout"
    return j.select(
        "seq", *ATTEMPT_KEY, "kind", "message", F.col("req_method").alias("method"), F.col("req_url").alias("url"),
        F.when(~timeout, F.coalesce("ev_status", "land_status")).alias("status_code"),
        F.when(~timeout, F.col("land_headers")).alias("response_headers"),
        F.when(~timeout, F.col("ev_body")).alias("response_body"),
    )


def mark_lineage(marks: DataFrame, navigations: DataFrame) -> DataFrame:
    """Each mark's producing attempt: same navigation id, id time within the attempt's span.

    An equi-join on the navigation id (an id has a handful of attempts), a span filter to the
    millisecond, and the higher attempt on a tie.
    """
    from trademill.functions.ids import id_millis

    m = marks.select(F.col("id").alias("mark_id"), "navigation_id", id_millis(F.col("id")).alias("t"))
    n = navigations.select(
        F.col("id").alias("nav_id"), "attempt", "parent_id",
        (F.unix_millis("started_at") + F.col("started_at_ms")).alias("t0"),
        (F.unix_millis("ended_at") + F.col("ended_at_ms")).alias("t1"),
    )
    j = m.join(n, (m["navigation_id"] == n["nav_id"]) & (n["t0"] <= m["t"]) & (n["t1"] >= m["t"]), "left")
    best = j.groupBy("mark_id", "navigation_id").agg(
        F.max_by(F.struct("attempt", "parent_id"), F.col("attempt")).alias("b")
    )
    return best.select("mark_id", "navigation_id", F.col("b.attempt").alias("attempt"), F.col("b.parent_id").alias("parent_id"))


# --- parent chains -------------------------------------------------------------------------


def navigation_parents(events: DataFrame) -> DataFrame:
    """Each navigation id with a start event and the parent of its lowest-seq start."""
    return (
        events.where(F.col("kind") == "start")
        .groupBy("id")
        .agg(F.min_by("parent_id", "seq").alias("parent_id"))
    )


def navigation_roots(events: DataFrame) -> DataFrame:
    """Follow parent chains to the seed: ``root_id``, ``depth`` and ``broken``.

    Pointer jumping: every unresolved node keeps a pointer ``next`` some ``d`` steps up its
    chain and, each round, jumps to its pointer's pointer (one equi-join), so a chain of
    length n resolves in about log2(n) rounds. A node resolves when its pointer reaches a seed
    (NULL parent) or an unknown parent. Nodes still unresolved after log2(N) + 2 rounds lead
    into a cycle; only they are walked one parent per round, which stops each walk at the
    first revisited id. Each round is checkpointed to the session's checkpoint folder when one
    is set, which cuts the lineage.
    """
    from trademill.sources.tables import checkpoint_dir

    spark = events.sparkSession
    folder = checkpoint_dir(spark)
    if folder is not None:
        spark.sparkContext.setCheckpointDir(folder)

    def cut(df: DataFrame) -> DataFrame:
        return df.checkpoint() if folder is not None else df.persist()

    parents = cut(navigation_parents(events))
    known = parents.select(F.col("id").alias("k_id"))
    nodes = parents.join(known, parents["parent_id"] == known["k_id"], "left").select(
        "id",
        F.when(F.col("k_id").isNotNull(), F.col("parent_id")).alias("next"),
        F.when(F.col("k_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("d"),
        F.col("k_id").isNull().alias("done"),
        F.when(F.col("k_id").isNull(), F.col("id")).alias("root"),
        (F.col("parent_id").isNotNull() & F.col("k_id").isNull()).alias("broken"),
    )
    nodes = cut(nodes)
    total = nodes.count()
    rounds = max(1, total.bit_length()) + 2
    for _ in range(rounds):
        if nodes.where(~F.col("done")).isEmpty():
            break
        target = nodes.select(
            F.col("id").alias("t_id"), F.col("next").alias("t_next"), F.col("d").alias("t_d"),
            F.col("done").alias("t_done"), F.col("root").alias("t_root"), F.col("broken").alias("t_broken"),
        )
        open_rows = nodes.where(~F.col("done")).join(target, F.col("next") == F.col("t_id"))
        stepped = open_rows.select(
            "id",
            F.when(F.col("t_done"), F.lit(None).cast("string")).otherwise(F.col("t_next")).alias("next"),
            (F.col("d") + F.col("t_d")).alias("d"),
            F.col("t_done").alias("done"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root"),
            F.when(F.col("t_done"), F.col("t_broken")).otherwise(F.lit(False)).alias("broken"),
        )
        nodes = cut(nodes.where(F.col("done")).unionByName(stepped))
    resolved = nodes.where(F.col("done")).select(
        "id", F.col("root").alias("root_id"), F.col("d").cast("int").alias("depth"), "broken"
    )
    cyclic = nodes.where(~F.col("done")).select("id")
    if cyclic.isEmpty():
        return resolved
    return resolved.unionByName(_walk_to_revisit(parents.join(cyclic, "id", "left_semi"), cut))


def _walk_to_revisit(parents: DataFrame, cut) -> DataFrame:
    """Walk chains that lead into a cycle one parent per round, stopping at the first revisit.

    Every parent of these nodes leads into the cycle too, so no walk ends at a seed.
    """
    known = parents.select(F.col("id").alias("p_id"), F.col("parent_id").alias("p_parent"))
    walkers = parents.select(
        "id", F.col("id").alias("cur"), F.col("parent_id").alias("next"), F.lit(0).alias("depth"),
        F.array("id").alias("path"), F.lit(True).alias("moving"),
    )
    while True:
        moving = walkers.where("moving")
        j = moving.join(known, moving["next"] == known["p_id"], "left")
        advance = F.col("p_id").isNotNull() & ~F.array_contains(F.col("path"), F.col("next"))
        stepped = j.select(
            "id",
            F.when(advance, F.col("next")).otherwise(F.col("cur")).alias("cur"),
            F.when(advance, F.col("p_parent")).otherwise(F.col("next")).alias("next"),
            F.when(advance, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(advance, F.array_append("path", F.col("next"))).otherwise(F.col("path")).alias("path"),
            advance.alias("moving"),
        )
        walkers = cut(walkers.where(~F.col("moving")).unionByName(stepped))
        if walkers.where("moving").isEmpty():
            break
    return walkers.select("id", F.col("cur").alias("root_id"), F.col("depth").cast("int").alias("depth"), F.lit(True).alias("broken"))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------
# Independent statements of the attempt views; tests compare the jobs with them.

_ATTEMPT_PARTS_SQL = """
ev AS (SELECT * REPLACE (CAST(coalesce(attempt, 0) AS SMALLINT) AS attempt) FROM navigation_events),
starts AS (
  SELECT * FROM ev WHERE kind = 'start'
  QUALIFY row_number() OVER (PARTITION BY id, attempt ORDER BY seq) = 1),
ends AS (
  SELECT * FROM ev WHERE kind = 'end'
  QUALIFY row_number() OVER (PARTITION BY id, attempt ORDER BY seq) = 1),
excs AS (
  SELECT * FROM ev WHERE kind = 'exception'
  QUALIFY row_number() OVER (PARTITION BY id, attempt ORDER BY seq DESC) = 1)
"""

LABEL_ATTEMPTS_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
n AS (
  SELECT run_id, request_id, id, attempt,
         CAST(row_number() OVER (PARTITION BY run_id, request_id ORDER BY ts, seq) - 1 AS INTEGER) AS number,
         first_value(id) OVER (PARTITION BY run_id, request_id ORDER BY ts, seq) AS first_id
  FROM starts)
SELECT n.run_id, n.request_id, n.number, n.first_id, n.attempt,
  CASE WHEN e.id IS NULL THEN NULL
       WHEN e.outcome = 'Success' THEN 'Success'
       WHEN e.outcome IN ('Retry', 'Failure') OR x.id IS NOT NULL THEN
         CASE WHEN n.number < {DEFAULT_MAX_ATTEMPTS - 1} THEN 'Retry' ELSE 'Failure' END
  END AS label
FROM n LEFT JOIN ends e ON e.id = n.id AND e.attempt = n.attempt
LEFT JOIN excs x ON x.id = n.id AND x.attempt = n.attempt
"""

RETRY_BACKLOG_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
a AS (
  SELECT s.run_id, s.request_id, s.id, s.attempt, s.url, s.user_data, e.outcome,
         x.error.type AS etype, x.error.message AS emsg
  FROM starts s LEFT JOIN ends e ON e.id = s.id AND e.attempt = s.attempt
  LEFT JOIN excs x ON x.id = s.id AND x.attempt = s.attempt),
last AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY run_id, request_id ORDER BY attempt DESC) = 1),
cnt AS (SELECT run_id, request_id, count(DISTINCT attempt) AS attempts FROM a GROUP BY ALL)
SELECT l.run_id, l.request_id, l.id, c.attempts, l.etype AS last_error_type, l.emsg AS last_error_message,
       l.url, l.user_data
FROM last l JOIN cnt c ON c.run_id = l.run_id AND c.request_id = l.request_id
WHERE l.outcome = 'Failure'
"""

NAVIGATION_EXCEPTIONS_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
k AS (SELECT DISTINCT id, attempt FROM ev)
SELECT k.id, k.attempt, x.id IS NOT NULL AS exception_present, x.error.name AS exception_name,
       x.error.type AS exception_type, x.error.message AS exception_message, x.error.stack AS exception_stack_trace
FROM k LEFT JOIN excs x ON x.id = k.id AND x.attempt = k.attempt
"""

COLLECT_URLS_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
u AS (
  SELECT id, attempt, seq, label, url FROM ev WHERE kind = 'url'
  QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT s.id, s.attempt,
  coalesce(list({{'label': u.label, 'url': u.url}} ORDER BY u.seq) FILTER (WHERE u.seq IS NOT NULL), []) AS collected_urls
FROM starts s LEFT JOIN u ON u.id = s.id AND u.attempt = s.attempt
GROUP BY s.id, s.attempt
"""

CRAWL_HEALTH_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
a AS (
  SELECT s.run_id, s.request_id, s.id, s.attempt, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day,
         e.id IS NOT NULL AS has_end, e.outcome
  FROM starts s LEFT JOIN ends e ON e.id = s.id AND e.attempt = s.attempt),
last AS (
  SELECT run_id, request_id, outcome AS last_outcome FROM a
  QUALIFY row_number() OVER (PARTITION BY run_id, request_id ORDER BY attempt DESC) = 1),
d AS (
  SELECT a.day, count(*) AS attempts,
    count(*) FILTER (WHERE a.outcome = 'Success') AS success,
    count(*) FILTER (WHERE a.outcome = 'Retry') AS retry,
    count(*) FILTER (WHERE a.outcome = 'Failure') AS failure,
    count(*) FILTER (WHERE NOT a.has_end) AS open_attempts,
    count(DISTINCT (a.run_id, a.request_id)) AS requests,
    count(DISTINCT (a.run_id, a.request_id)) FILTER (WHERE l.last_outcome = 'Failure') AS failed_requests
  FROM a JOIN last l ON l.run_id = a.run_id AND l.request_id = a.request_id
  GROUP BY a.day),
x AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, error.type AS t, count(DISTINCT seq) AS n
  FROM ev WHERE kind = 'exception' AND error.type IS NOT NULL GROUP BY ALL),
top AS (SELECT day, t AS top_error FROM x QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, t) = 1)
SELECT d.day, d.attempts, d.success, d.retry, d.failure, d.open_attempts, d.requests, d.failed_requests,
       top.top_error
FROM d LEFT JOIN top ON top.day = d.day
"""

RESPONSE_ERRORS_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
land AS (
  SELECT id, attempt,
    arg_max(status_code, seq) FILTER (WHERE status_code IS NOT NULL AND status_code <> 0) AS status_code,
    arg_max(response_headers, seq) FILTER (WHERE response_headers IS NOT NULL) AS response_headers
  FROM ev WHERE kind = 'landing' GROUP BY ALL),
errs AS (
  SELECT * FROM ev
  WHERE kind = 'exception' AND error.type IN ('ResponseTimeoutError', 'ResponseStatusError', 'ResponseBodyError')
  QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT x.seq, x.id, x.attempt,
  CASE x.error.type WHEN 'ResponseTimeoutError' THEN 'timeout' WHEN 'ResponseStatusError' THEN 'status'
                    ELSE 'body' END AS kind,
  x.error.message AS message, s.method, s.url,
  CASE WHEN x.error.type <> 'ResponseTimeoutError' THEN coalesce(x.status_code, l.status_code) END AS status_code,
  CASE WHEN x.error.type <> 'ResponseTimeoutError' THEN l.response_headers END AS response_headers,
  CASE WHEN x.error.type <> 'ResponseTimeoutError' THEN x.response_body END AS response_body
FROM errs x LEFT JOIN starts s ON s.id = x.id AND s.attempt = x.attempt
LEFT JOIN land l ON l.id = x.id AND l.attempt = x.attempt
"""


def attempt_latency(events: DataFrame) -> DataFrame:
    """Per UTC day of start and outcome: ended attempts, and the median and 95th percentile
    of their duration from start to end event in milliseconds (approximate percentiles,
    computed with bounded memory per group)."""
    f = attempt_fields(fold_attempts(events)).where(F.col("has_end") & F.col("has_start"))
    ms = F.unix_millis("end_ts") - F.unix_millis("start_ts")
    return (
        f.select(utc_date(F.col("start_ts")).alias("day"), "outcome", ms.alias("ms"))
        .groupBy("day", "outcome")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.percentile_approx("ms", 0.5).alias("median_ms"),
            F.percentile_approx("ms", 0.95).alias("p95_ms"),
        )
    )

_LANDING_FOLD_SQL = """
land AS (
  SELECT id, attempt,
    arg_max(status_code, seq) FILTER (WHERE status_code IS NOT NULL AND status_code <> 0) AS status_code,
    arg_max(response_headers, seq) FILTER (WHERE response_headers IS NOT NULL) AS response_headers,
    arg_max(remote_address, seq) FILTER (WHERE coalesce(remote_address, '') <> '') AS remote_address,
    arg_max(remote_port, seq) FILTER (WHERE remote_port IS NOT NULL AND remote_port <> 0) AS remote_port,
    arg_max(security_details, seq) FILTER (WHERE security_details IS NOT NULL) AS security_details,
    arg_max(url, seq) FILTER (WHERE coalesce(url, '') <> '') AS landing_url
  FROM ev WHERE kind = 'landing' GROUP BY ALL)
"""


def _landings_sql() -> str:
    from trademill.functions.domains import domains_sql

    return f"""
WITH {_ATTEMPT_PARTS_SQL}, {_LANDING_FOLD_SQL},
base AS (
  SELECT s.id, s.attempt, s.url AS start_url, l.status_code, l.response_headers, l.remote_address, l.remote_port,
         l.security_details, l.landing_url
  FROM starts s LEFT JOIN land l ON l.id = s.id AND l.attempt = s.attempt),
dom AS ({domains_sql("SELECT landing_url AS url FROM base")})
SELECT b.id, b.attempt, b.status_code, b.response_headers, b.remote_address, b.remote_port, b.security_details,
       b.landing_url, d.host AS landing_host, d.domain AS landing_domain,
       b.landing_url IS NOT NULL AND b.landing_url IS DISTINCT FROM b.start_url AS redirected
FROM base b LEFT JOIN dom d ON d.url = b.landing_url
"""


def _endings_sql() -> str:
    from trademill.functions.domains import domains_sql

    return f"""
WITH {_ATTEMPT_PARTS_SQL}, {_LANDING_FOLD_SQL},
base AS (
  SELECT e.id, e.attempt, e.outcome, date_trunc('second', e.ts) AS ended_at,
         CAST(epoch_ms(e.ts) % 1000 AS INTEGER) AS ended_at_ms, e.title, e.content_location, e.screenshot_location,
         CASE WHEN e.url IS NOT NULL AND e.url IS DISTINCT FROM l.landing_url THEN e.url ELSE l.landing_url END
           AS landing_url,
         s.url AS start_url
  FROM ends e LEFT JOIN land l ON l.id = e.id AND l.attempt = e.attempt
  LEFT JOIN starts s ON s.id = e.id AND s.attempt = e.attempt),
dom AS ({domains_sql("SELECT landing_url AS url FROM base")})
SELECT b.id, b.attempt, b.outcome, b.ended_at, b.ended_at_ms, b.title, b.content_location, b.screenshot_location,
       b.landing_url, d.host AS landing_host, d.domain AS landing_domain,
       b.landing_url IS NOT NULL AND b.landing_url IS DISTINCT FROM b.start_url AS redirected
FROM base b LEFT JOIN dom d ON d.url = b.landing_url
"""


NAVIGATION_LANDINGS_SQL = _landings_sql()
NAVIGATION_ENDINGS_SQL = _endings_sql()


def _starts_sql() -> str:
    from trademill.functions.domains import domains_sql

    kept = ", ".join(f"'{k}'" for k in PROXY_KEYS)
    dropped = ", ".join(f"'{k}'" for k in NON_TAG_KEYS)
    return f"""
WITH {_ATTEMPT_PARTS_SQL},
base AS (
  SELECT id, attempt, parent_id, session_id, method, url, office_code, request_headers,
    CASE WHEN proxy IS NOT NULL THEN map_from_entries(list_filter(map_entries(proxy), lambda e: e.key IN ({kept}))) END
      AS request_proxy,
    map_from_entries(
      list_filter(map_entries(coalesce(user_data, MAP {{}})), lambda e: e.key NOT IN ({dropped}))
      || [{{'key': 'requestId', 'value': request_id}}]) AS tags,
    date_trunc('second', ts) AS started_at, CAST(epoch_ms(ts) % 1000 AS INTEGER) AS started_at_ms
  FROM starts),
dom AS ({domains_sql("SELECT url FROM base")})
SELECT b.id, b.attempt, b.parent_id, b.session_id, b.method, b.url, d.host, d.domain, b.office_code,
       b.request_headers, b.request_proxy, b.tags, b.started_at, b.started_at_ms
FROM base b LEFT JOIN dom d ON d.url = b.url
"""


NAVIGATION_STARTS_SQL = _starts_sql()


# Reference SQL (DuckDB): blobs of each request's last failed or retried attempt, matched by
# the path ending with the attempt's stored location.
EXPORT_FAILURES_SQL = f"""
WITH {_ATTEMPT_PARTS_SQL},
failed AS (
  SELECT s.request_id, e.id, e.attempt, e.content_location, e.screenshot_location
  FROM ends e JOIN starts s ON s.id = e.id AND s.attempt = e.attempt
  WHERE e.outcome IN ('Retry', 'Failure')),
last AS (SELECT * FROM failed QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1),
wanted AS (
  SELECT request_id, id, attempt, 'content' AS kind, content_location AS loc FROM last WHERE content_location IS NOT NULL
  UNION ALL
  SELECT request_id, id, attempt, 'screenshot', screenshot_location FROM last WHERE screenshot_location IS NOT NULL),
hit AS (
  SELECT w.*, f.path, f.length FROM wanted w JOIN artifact_files f ON ends_with(f.path, w.loc)
  QUALIFY row_number() OVER (PARTITION BY w.request_id, w.kind ORDER BY f.path) = 1)
SELECT request_id, kind, id AS navigation_id, attempt,
       request_id || CASE kind WHEN 'content' THEN '_content.html' ELSE '_screenshot.png' END AS file_name,
       length AS bytes
FROM hit
"""
