"""Requests: seeds from run arguments, keys, validation, de-duplication and the next work list.

A request is one search page: office, filter key, strategy (``Day``, ``DateRange`` or
``Value``), the filter value and a page number. Its unique key is
``{office}-{key}-{strategy}-{yyyy-MM-dd}-{page}``. The identity used for de-duplication is
``(run_id, unique_key, case_number)`` with NULLs equal, because two case lookups on one day
share a key text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trademill.functions.dates import format_iso_date
from trademill.functions.text import clean
from trademill.functions.timeutil import iso_midnight, utc_date
from trademill.operators.marks import clock_literal
from trademill.operators.pages import CAPTURE_KEY, label_pages, listing_candidates
from trademill.operators.htmlparse import DETAILS, parse_pages

OFFICE = "MY"
# The seven date keys, in the order a date sweep emits them.
DATE_KEYS = (
    "ApplicationDate",
    "AcceptanceDate",
    "PriorityDate",
    "PublicationDate",
    "RegistrationDate",
    "RenewalDueDate",
    "CertificateIssueDate",
)
CASE_KEY = "CaseNumber"
STRATEGIES = ("Day", "DateRange", "Value")
HITS_PER_PAGE = 50
IDENTITY = ["run_id", "unique_key", "case_number"]


# --- keys ----------------------------------------------------------------------------------


def request_key(
    office: Column, key: Column, strategy: Column, start: Column, end: Column, request_day: Column, page: Column
) -> Column:
    """``{office}-{key}-{strategy}-{date}-{page}``; NULL when a part is missing.

    The date is the start date when the key names a date, else the request's day; a date range
    writes ``{start}_{end}``. A NULL page counts as 1.
    """
    date_part = (
        F.when(
            key.contains("Date") & (strategy == "DateRange"),
            F.when(start.isNotNull() & end.isNotNull(), F.concat(format_iso_date(start), F.lit("_"), format_iso_date(end))),
        )
        .when(key.contains("Date"), format_iso_date(start))
        .otherwise(format_iso_date(request_day))
    )
    page_part = F.coalesce(page, F.lit(1)).cast("string")
    parts_ok = clean(office).isNotNull() & clean(key).isNotNull() & clean(strategy).isNotNull()
    text = F.concat_ws("-", office, key, strategy, date_part, page_part)
    return F.when(parts_ok & date_part.isNotNull(), text)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with replayed copies removed (rows equal in ``seq`` are copies)."""
    return requests.dropDuplicates(["seq"])


def key_requests(requests: DataFrame) -> DataFrame:
    """Every distinct queued request with its computed unique key."""
    r = distinct_requests(requests)
    key = request_key(
        F.col("office_code"), F.col("filter_key"), F.col("filter_strategy"), F.col("start_date"),
        F.col("end_date"), utc_date(F.col("requested_at")), F.col("page_number"),
    )
    return r.select("seq", "run_id", key.alias("computed_key"))


# --- validation ----------------------------------------------------------------------------


def reject_reason() -> Column:
    """The first failing check of a request, NULL when it is valid."""
    strategy = clean(F.col("filter_strategy"))
    value_missing = (
        F.when(strategy == "Day", F.col("start_date").isNull())
        .when(strategy == "DateRange", F.col("start_date").isNull() | F.col("end_date").isNull())
        .when(strategy == "Value", clean(F.col("case_number")).isNull())
        .otherwise(F.lit(True))
    )
    return (
        F.when(clean(F.col("office_code")).isNull(), "missing office_code")
        .when(strategy.isNull() | ~strategy.isin(*STRATEGIES), "missing filter_strategy")
        .when(clean(F.col("filter_key")).isNull(), "missing filter_key")
        .when(value_missing, "missing filter_value")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each distinct request with its reject reason, or its resolved dates and page."""
    r = distinct_requests(requests).withColumn("reject_reason", reject_reason())
    ok = F.col("reject_reason").isNull()
    strategy = clean(F.col("filter_strategy"))
    start = F.when(ok & strategy.isin("Day", "DateRange"), F.col("start_date"))
    end = F.when(ok & (strategy == "Day"), F.col("start_date")).when(ok & (strategy == "DateRange"), F.col("end_date"))
    return r.select(
        "seq", "run_id", "reject_reason",
        start.alias("resolved_start"), end.alias("resolved_end"),
        F.when(ok, F.coalesce(F.col("page_number"), F.lit(1))).cast("int").alias("page_number"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests that pass validation, with the page defaulting to 1."""
    r = distinct_requests(requests).where(reject_reason().isNull())
    return r.withColumn("page_number", F.coalesce(F.col("page_number"), F.lit(1)).cast("int"))


# --- de-duplication ------------------------------------------------------------------------


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One request per identity, the lowest ``seq`` winning (a grouped ``min_by``)."""
    cols = ["seq", "requested_at", "filter_key", "filter_strategy", "start_date", "page_number", "parent_id"]
    first = requests.groupBy(*IDENTITY).agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r"))
    return first.select(*IDENTITY, *[F.col("r." + c).alias(c) for c in cols])


def _identity_match(left: DataFrame, right: DataFrame) -> Column:
    return (
        (left["run_id"] == right["run_id"])
        & left["unique_key"].eqNullSafe(right["unique_key"])
        & left["case_number"].eqNullSafe(right["case_number"])
    )


def unseen_requests(new: DataFrame, seen: DataFrame) -> DataFrame:
    """New requests whose identity is not among ``seen``; the smallest (parent, attempt) per identity."""
    seen_ids = seen.select(*IDENTITY).dropDuplicates(IDENTITY)
    fresh = new.join(seen_ids, _identity_match(new, seen_ids), "left_anti")
    best = fresh.groupBy(*IDENTITY).agg(
        F.min_by(F.struct("parent_id", "attempt", "page_number"), F.struct("parent_id", "attempt")).alias("r")
    )
    return best.select(*IDENTITY, "r.parent_id", "r.attempt", "r.page_number")


# --- seeds from run arguments --------------------------------------------------------------


def _run_args(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        "started_at",
        F.lower(clean(F.col("key_arg"))).alias("key_lc"),
        F.try_to_date(clean(F.col("start_arg")), "yyyy-MM-dd").alias("start"),
        F.try_to_date(clean(F.col("end_arg")), "yyyy-MM-dd").alias("end"),
        clean(F.col("case_arg")).alias("case"),
        utc_date(F.col("started_at")).alias("today"),
    )


def _canonical_date_key(key_lc: Column) -> Column:
    expr = None
    for k in DATE_KEYS:
        expr = F.when(key_lc == k.lower(), k) if expr is None else expr.when(key_lc == k.lower(), k)
    return expr


def _sweep(runs: DataFrame, start: Column, end: Column) -> DataFrame:
    """Day requests for each day in ``[start, end]`` times the seven keys, numbered from 1."""
    keys = F.array(*[F.lit(k) for k in DATE_KEYS])
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    per_day = runs.select("*", F.posexplode(days).alias("day_idx", "day"))
    return per_day.select(
        "*", F.posexplode(keys).alias("key_idx", "filter_key")
    ).withColumn("ordinal", (F.col("day_idx") * len(DATE_KEYS) + F.col("key_idx") + 1).cast("int"))


def range_requests(runs: DataFrame) -> DataFrame:
    """Each date sweep expanded to one Day request per day of its inclusive range and per key."""
    args = _run_args(runs).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    sw = _sweep(args, F.col("start"), F.col("end"))
    return sw.select(
        "run_id", "ordinal", "filter_key", F.lit("Day").alias("filter_strategy"),
        F.col("day").alias("start_date"), F.lit(1).alias("page_number"),
    )


def day_requests(runs: DataFrame) -> DataFrame:
    """One first-page Day request per run naming a single date key and a start date."""
    args = _run_args(runs)
    key = _canonical_date_key(F.col("key_lc"))
    return args.where(key.isNotNull() & F.col("start").isNotNull()).select(
        "run_id", F.lit(OFFICE).alias("office_code"), key.alias("filter_key"),
        F.lit("Day").alias("filter_strategy"), F.col("start").alias("start_date"), F.lit(1).alias("page_number"),
    )


def case_requests(runs: DataFrame) -> DataFrame:
    """One Value request per case lookup, stamped with the UTC day the run started."""
    args = _run_args(runs)
    return args.where((F.col("key_lc") == "casenumber") & F.col("case").isNotNull()).select(
        "run_id", F.lit(OFFICE).alias("office_code"), F.lit(CASE_KEY).alias("filter_key"),
        F.lit("Value").alias("filter_strategy"), F.col("case").alias("case_number"),
        F.col("today").alias("request_date"), F.lit(1).alias("page_number"),
    )


def case_lookups(applications: DataFrame, clock=None) -> DataFrame:
    """One Value request for each row's ``case_number``, stamped with the UTC day of ``clock`` (now, when absent)."""
    return applications.select(
        F.coalesce("office_code", F.lit(OFFICE)).alias("office_code"), F.lit(CASE_KEY).alias("filter_key"),
        F.lit("Value").alias("filter_strategy"), "case_number", utc_date(clock_literal(clock)).alias("request_date"),
        F.lit(1).alias("page_number"),
    )


def plan_run_requests(runs: DataFrame) -> DataFrame:
    """Seed requests of each run by the first matching rule: case lookup, single date key,
    date sweep, or a sweep of the run's own day."""
    args = _run_args(runs)
    date_key = _canonical_date_key(F.col("key_lc"))
    rule = (
        F.when((F.col("key_lc") == "casenumber") & F.col("case").isNotNull(), 1)
        .when(date_key.isNotNull() & F.col("start").isNotNull(), 2)
        .when(F.col("start").isNotNull() & F.col("end").isNotNull(), 3)
        .otherwise(4)
    )
    args = args.withColumn("rule", rule).withColumn("date_key", date_key)
    lookups = args.where(F.col("rule") == 1).select(
        "run_id", F.lit(1).alias("ordinal"), F.lit(CASE_KEY).alias("filter_key"), F.lit("Value").alias("filter_strategy"),
        F.lit(None).cast("date").alias("start_date"), F.col("case").alias("case_number"), F.col("today").alias("key_day"),
    )
    singles = args.where(F.col("rule") == 2).select(
        "run_id", F.lit(1).alias("ordinal"), F.col("date_key").alias("filter_key"), F.lit("Day").alias("filter_strategy"),
        F.col("start").alias("start_date"), F.lit(None).cast("string").alias("case_number"), F.col("start").alias("key_day"),
    )
    swept = args.where(F.col("rule").isin(3, 4))
    s = F.when(F.col("rule") == 3, F.col("start")).otherwise(F.col("today"))
    e = F.when(F.col("rule") == 3, F.col("end")).otherwise(F.col("today"))
    sweeps = _sweep(swept, s, e).select(
        "run_id", "ordinal", "filter_key", F.lit("Day").alias("filter_strategy"),
        F.col("day").alias("start_date"), F.lit(None).cast("string").alias("case_number"), F.col("day").alias("key_day"),
    )
    allr = lookups.unionByName(singles).unionByName(sweeps)
    return allr.select(
        "run_id", F.col("ordinal").cast("int").alias("ordinal"), F.lit(OFFICE).alias("office_code"), "filter_key",
        "filter_strategy", "start_date", "case_number", F.lit(1).alias("page_number"),
        F.concat_ws("-", F.lit(OFFICE), F.col("filter_key"), F.col("filter_strategy"), format_iso_date(F.col("key_day")), F.lit("1")).alias("unique_key"),
    )


# --- result pages --------------------------------------------------------------------------

SEARCH = ["run_id", "filter_key", "filter_strategy", "filter_value"]


def filter_day(value: Column) -> Column:
    """The date part of a stored filter value (``yyyy-MM-ddT00:00:00.000Z`` for day searches)."""
    return F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd")


def _parsed_listing(captures: DataFrame, listings_only: bool = True) -> DataFrame:
    keep = [c for c in captures.columns if c not in ("html", "screenshot")]
    source = listing_candidates(captures) if listings_only else captures
    return label_pages(parse_pages(source, keep=keep, details=() if listings_only else DETAILS))


def answered_key(page: Column) -> tuple[Column, Column]:
    """For a capture: the unique key of the request for ``page`` of its search, and the search's first day.

    A date range's value names both its days; a missing second one means the first.
    """
    dated = F.col("filter_strategy").isin("Day", "DateRange")
    start = F.when(dated, filter_day(F.col("filter_value")))
    end_text = F.regexp_extract(F.coalesce(F.col("filter_value"), F.lit("")), r"(\d{4}-\d{2}-\d{2})\D+(\d{4}-\d{2}-\d{2})", 2)
    end = F.when(F.col("filter_strategy") == "DateRange", F.try_to_date(F.nullif(end_text, F.lit("")), "yyyy-MM-dd"))
    key = request_key(
        F.lit(OFFICE), F.col("filter_key"), F.col("filter_strategy"), start, F.coalesce(end, start),
        utc_date(F.col("captured_at")), page,
    )
    return key, start


def child_requests_of(results: DataFrame) -> DataFrame:
    """Requests for the pages linked from result pages (rows carrying pager columns).

    The pager links are exploded next to the capture's own filter columns, so the result
    pages are read once and never joined back to themselves.
    """
    current = F.coalesce(
        F.nullif(F.regexp_extract(F.coalesce("pager_span", F.lit("")), r"(\d+)", 1), F.lit("")).try_cast("int"), F.lit(1)
    )
    link = F.col("link")
    link_text = F.coalesce(link["text"], F.lit(""))
    number = F.nullif(F.regexp_extract(F.coalesce(link["href"], F.lit("")), r"Page\$(\d+)", 1), F.lit("")).try_cast("int")
    links = (
        results.select(
            "navigation_id", "attempt", "run_id", "filter_key", "filter_strategy", "filter_value", "captured_at",
            current.alias("current_page"), F.explode("pager_links").alias("link"),
        )
        .where(~link_text.contains("<<") & ~link_text.contains(">>"))
        .withColumn("linked_page", number)
        .where(F.col("linked_page").isNotNull())
        .drop("link")
        .dropDuplicates(["navigation_id", "attempt", "linked_page"])
    )
    case = F.when(F.col("filter_strategy") == "Value", F.col("filter_value"))
    key, start = answered_key(F.col("linked_page"))
    return links.select(
        F.col("navigation_id").alias("parent_id"), "attempt", F.col("linked_page").alias("page_number"), "run_id",
        F.lit(OFFICE).alias("office_code"), "filter_key", "filter_strategy", start.alias("start_date"),
        case.alias("case_number"), key.alias("unique_key"),
    )


def child_requests(captures: DataFrame) -> DataFrame:
    """One request per pager link of each captured result page, pointing at the parent navigation."""
    parsed = _parsed_listing(captures).where(F.col("label") == "results")
    keep = [c for c in captures.columns if c not in ("html", "screenshot")]
    results = parsed.select(*keep, "pager_links", "pager_span").dropDuplicates(CAPTURE_KEY)
    return child_requests_of(results)


def _listing_pages(parsed: DataFrame) -> DataFrame:
    """Per search and page number: the latest capture's listed hits, and the reported total."""
    listed = F.when(
        F.col("label") == "results",
        F.size(F.array_distinct(F.transform(F.coalesce("hits_listed", F.array()), lambda h: h["n"]))),
    ).otherwise(F.lit(0))
    pages = parsed.where(F.col("label").isin("results", "no_results")).select(
        *SEARCH, F.coalesce("page_number", F.lit(1)).alias("page"), "captured_at", "attempt", "hits", "label",
        "navigation_id", listed.alias("listed"),
    )
    return pages.groupBy(*SEARCH, "page").agg(
        F.max("hits").alias("hits"),
        F.max_by(F.struct("listed", "navigation_id"), F.struct("captured_at", "attempt")).alias("latest"),
    )


def _totals(pages: DataFrame) -> DataFrame:
    t = pages.groupBy(*SEARCH).agg(
        F.coalesce(F.max("hits"), F.lit(0)).cast("bigint").alias("reported"),
        F.sum("latest.listed").cast("bigint").alias("listed"),
        F.count(F.lit(1)).alias("pages_seen"),
        F.max_by(F.col("latest.navigation_id"), F.when(F.col("page") == 1, F.lit(1))).alias("page1_navigation"),
    )
    return t.withColumn("page_count", F.ceil(F.col("reported") / F.lit(HITS_PER_PAGE)).cast("bigint"))


def result_totals(captures: DataFrame) -> DataFrame:
    """Per search: reported hits, implied page count, hits listed on captured pages, pages seen."""
    parsed = _parsed_listing(captures)
    parsed = parsed.select(*SEARCH, *CAPTURE_KEY, "page_number", "captured_at", "label", "hits", "hits_listed")
    parsed = parsed.dropDuplicates(CAPTURE_KEY)
    return _totals(_listing_pages(parsed)).select(*SEARCH, "reported", "page_count", "listed", "pages_seen")


def search_completeness(captures: DataFrame) -> DataFrame:
    """Per search: hits reported by the office against distinct marks extracted from its detail pages.

    One parse feeds both sides: listing pages and detail pages are aggregated from the same
    parsed rows in one pass per search page, then per search.
    """
    parsed = _parsed_listing(captures, listings_only=False).select(
        *SEARCH, *CAPTURE_KEY, "page_number", "label", "hits", "raw_application_number"
    ).dropDuplicates(CAPTURE_KEY)
    page = F.coalesce("page_number", F.lit(1))
    is_listing = F.col("label").isin("results", "no_results")
    extracted_pos = F.when(
        (F.col("label") == "detail") & clean(F.col("raw_application_number")).isNotNull(), F.col("position")
    )
    per_page = parsed.select(
        *SEARCH, page.alias("page"), "hits", is_listing.alias("listing"), extracted_pos.alias("pos")
    ).groupBy(*SEARCH, "page").agg(
        F.max(F.when(F.col("listing"), F.col("hits"))).alias("hits"),
        F.max(F.col("listing").cast("int")).alias("has_listing"),
        F.count_distinct("pos").alias("extracted"),
    )
    per_search = per_page.groupBy(*SEARCH).agg(
        F.max("has_listing").alias("has_listing"),
        F.coalesce(F.max("hits"), F.lit(0)).cast("bigint").alias("reported"),
        F.sum("extracted").cast("bigint").alias("extracted"),
    ).where(F.col("has_listing") == 1)
    missing = F.greatest(F.col("reported") - F.col("extracted"), F.lit(0)).cast("bigint")
    return per_search.select(*SEARCH, "reported", "extracted", missing.alias("missing"), (missing == 0).alias("complete"))


# --- finished work and the next work list --------------------------------------------------


def finished_searches(events: DataFrame) -> DataFrame:
    """(run, key, strategy, page, value) of navigations that ended in Success."""
    starts = events.where(F.col("kind") == "start").groupBy("id", "attempt").agg(
        F.min_by(F.struct("run_id", "user_data"), F.col("seq")).alias("s")
    )
    ends = events.where(F.col("kind") == "end").groupBy("id", "attempt").agg(
        F.min_by(F.col("outcome"), F.col("seq")).alias("outcome")
    )
    ok = starts.join(ends.where(F.col("outcome") == "Success"), ["id", "attempt"])
    ud = F.col("s.user_data")
    return ok.select(
        F.col("s.run_id").alias("run_id"),
        ud["filterKey"].alias("f_key"),
        ud["filterStrategy"].alias("f_strategy"),
        F.coalesce(ud["pageNumber"], F.lit("1")).alias("f_page"),
        ud["filterValue"].alias("f_value"),
    ).dropDuplicates()


def started_searches(events: DataFrame) -> DataFrame:
    """(run, key, strategy, page, value) of every navigation that started."""
    ud = F.col("user_data")
    return events.where(F.col("kind") == "start").select(
        "run_id",
        ud["filterKey"].alias("f_key"),
        ud["filterStrategy"].alias("f_strategy"),
        F.coalesce(ud["pageNumber"], F.lit("1")).alias("f_page"),
        ud["filterValue"].alias("f_value"),
    ).dropDuplicates()


def search_value(strategy: Column, start: Column, case: Column) -> Column:
    """The filter value a navigation records for a request."""
    return F.when(strategy == "Value", case).otherwise(iso_midnight(start))


def next_work_list(requests: DataFrame, children: DataFrame, events: DataFrame) -> DataFrame:
    """Valid enqueued requests plus discovered pages, one per identity, less finished searches."""
    queued = valid_requests(requests).select(
        *IDENTITY, "seq", "filter_key", "filter_strategy", "start_date", "page_number", "parent_id",
        F.lit(0).alias("src"),
    )
    found = children.select(
        *IDENTITY, F.lit(None).cast("bigint").alias("seq"), "filter_key", "filter_strategy", "start_date",
        F.col("page_number").cast("int").alias("page_number"), "parent_id", F.lit(1).alias("src"),
    )
    cands = queued.unionByName(found)
    order = F.struct("src", "seq", "parent_id", "page_number")
    cols = ["seq", "filter_key", "filter_strategy", "start_date", "page_number", "parent_id"]
    first = cands.groupBy(*IDENTITY).agg(F.min_by(F.struct(*cols), order).alias("r")).select(
        *IDENTITY, *[F.col("r." + c).alias(c) for c in cols]
    )
    done = finished_searches(events)
    first = first.withColumn("__v", search_value(F.col("filter_strategy"), F.col("start_date"), F.col("case_number")))
    cond = (
        (first["run_id"] == done["run_id"]) & (first["filter_key"] == done["f_key"])
        & (first["filter_strategy"] == done["f_strategy"])
        & (F.coalesce(first["page_number"], F.lit(1)).cast("string") == done["f_page"])
        & (first["__v"] == done["f_value"])
    )
    return first.join(done, cond, "left_anti").drop("__v")


def missing_days(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Date-sweep seeds whose first result page never ended in Success; ``tried`` if one started."""
    seeds = range_requests(runs).select("run_id", "filter_key", "start_date").withColumn(
        "__v", iso_midnight(F.col("start_date"))
    )

    def match(df: DataFrame) -> Column:
        return (
            (seeds["run_id"] == df["run_id"]) & (seeds["filter_key"] == df["f_key"])
            & (df["f_strategy"] == "Day") & (df["f_page"] == "1") & (seeds["__v"] == df["f_value"])
        )

    done = finished_searches(events)
    open_seeds = seeds.join(done, match(done), "left_anti")
    started = started_searches(events).withColumn("tried", F.lit(True))
    return open_seeds.join(started, match(started), "left").select(
        seeds["run_id"], seeds["filter_key"], seeds["start_date"], F.coalesce(F.col("tried"), F.lit(False)).alias("tried")
    ).dropDuplicates(["run_id", "filter_key", "start_date"])


def coverage_records(captures: DataFrame, clock=None) -> DataFrame:
    """A coverage row per Day search: what the office said it holds for that key and day."""
    from trademill.functions.ids import id_time, mint_id
    parsed = _parsed_listing(captures)
    parsed = parsed.select(*SEARCH, *CAPTURE_KEY, "page_number", "captured_at", "label", "hits", "hits_listed")
    totals = _totals(_listing_pages(parsed.dropDuplicates(CAPTURE_KEY))).where(F.col("filter_strategy") == "Day")
    now = clock_literal(clock)
    new_id = mint_id(now, F.concat_ws("|", "run_id", "filter_key", "filter_value"))
    day = filter_day(F.col("filter_value"))
    return totals.select(
        "run_id", "filter_key", "filter_value", new_id.alias("id"), id_time(new_id).alias("collected_at"),
        F.concat(F.lit("search:"), F.col("filter_key")).alias("source"), F.lit(OFFICE).alias("office_code"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.col("reported").alias("records_count"),
        day.alias("earliest_date"), day.alias("latest_date"), F.col("page1_navigation").alias("navigation_id"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------
# Independent statements of what the request jobs return; tests compare the jobs with them.

_TRIM = r"regexp_replace({0}, '^[\s\p{{Z}}\x{{FEFF}}]+|[\s\p{{Z}}\x{{FEFF}}]+$', '', 'g')"


def _sql_clean(col: str) -> str:
    return f"nullif({_TRIM.format(col)}, '')"


DEDUPE_REQUESTS_SQL = """
SELECT run_id, unique_key, case_number, seq, requested_at, filter_key, filter_strategy, start_date,
       page_number, parent_id
FROM requests
QUALIFY row_number() OVER (PARTITION BY run_id, unique_key, case_number ORDER BY seq) = 1
"""

VALIDATE_REQUESTS_SQL = f"""
WITH r AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
t AS (
  SELECT seq, run_id, start_date, end_date, page_number,
         {_sql_clean('office_code')} AS office, {_sql_clean('filter_strategy')} AS strategy,
         {_sql_clean('filter_key')} AS fkey, {_sql_clean('case_number')} AS case_no
  FROM r),
v AS (
  SELECT *, CASE
    WHEN office IS NULL THEN 'missing office_code'
    WHEN strategy IS NULL OR strategy NOT IN ('Day', 'DateRange', 'Value') THEN 'missing filter_strategy'
    WHEN fkey IS NULL THEN 'missing filter_key'
    WHEN (strategy = 'Day' AND start_date IS NULL)
      OR (strategy = 'DateRange' AND (start_date IS NULL OR end_date IS NULL))
      OR (strategy = 'Value' AND case_no IS NULL) THEN 'missing filter_value'
  END AS reject_reason FROM t)
SELECT seq, run_id, reject_reason,
  CASE WHEN reject_reason IS NULL AND strategy IN ('Day', 'DateRange') THEN start_date END AS resolved_start,
  CASE WHEN reject_reason IS NULL AND strategy = 'Day' THEN start_date
       WHEN reject_reason IS NULL AND strategy = 'DateRange' THEN end_date END AS resolved_end,
  CASE WHEN reject_reason IS NULL THEN CAST(coalesce(page_number, 1) AS INTEGER) END AS page_number
FROM v
"""

KEY_REQUESTS_SQL = f"""
WITH r AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
d AS (
  SELECT *, CASE
    WHEN contains(filter_key, 'Date') AND filter_strategy = 'DateRange' THEN
      strftime(start_date, '%Y-%m-%d') || '_' || strftime(end_date, '%Y-%m-%d')
    WHEN contains(filter_key, 'Date') THEN strftime(start_date, '%Y-%m-%d')
    ELSE strftime(CAST(requested_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d')
  END AS date_part FROM r)
SELECT seq, run_id, CASE
  WHEN {_sql_clean('office_code')} IS NULL OR {_sql_clean('filter_key')} IS NULL
    OR {_sql_clean('filter_strategy')} IS NULL OR date_part IS NULL THEN NULL
  ELSE office_code || '-' || filter_key || '-' || filter_strategy || '-' || date_part || '-'
       || CAST(coalesce(page_number, 1) AS VARCHAR)
END AS computed_key
FROM d
"""

_DATE_KEYS_SQL = ", ".join(f"({i}, '{k}')" for i, k in enumerate(DATE_KEYS, start=1))

RANGE_REQUESTS_SQL = f"""
WITH a AS (
  SELECT run_id,
         CAST(try_strptime({_TRIM.format('start_arg')}, '%Y-%m-%d') AS DATE) AS s,
         CAST(try_strptime({_TRIM.format('end_arg')}, '%Y-%m-%d') AS DATE) AS e
  FROM crawl_runs),
d AS (
  SELECT run_id, s, unnest(generate_series(0, date_diff('day', s, e))) AS di
  FROM a WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
k AS (SELECT * FROM (VALUES {_DATE_KEYS_SQL}) AS t(ki, filter_key))
SELECT d.run_id, CAST(d.di * 7 + k.ki AS INTEGER) AS ordinal, k.filter_key, 'Day' AS filter_strategy,
       CAST(d.s + CAST(d.di AS INTEGER) AS DATE) AS start_date, 1 AS page_number
FROM d JOIN k ON TRUE
"""

DAY_REQUESTS_SQL = f"""
WITH a AS (
  SELECT run_id, lower({_sql_clean('key_arg')}) AS k,
         CAST(try_strptime({_TRIM.format('start_arg')}, '%Y-%m-%d') AS DATE) AS s
  FROM crawl_runs),
k AS (SELECT * FROM (VALUES {_DATE_KEYS_SQL}) AS t(ki, filter_key))
SELECT a.run_id, 'MY' AS office_code, k.filter_key, 'Day' AS filter_strategy, a.s AS start_date, 1 AS page_number
FROM a JOIN k ON a.k = lower(k.filter_key)
WHERE a.s IS NOT NULL
"""

CASE_REQUESTS_SQL = f"""
SELECT run_id, 'MY' AS office_code, 'CaseNumber' AS filter_key, 'Value' AS filter_strategy,
       {_sql_clean('case_arg')} AS case_number, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS request_date,
       1 AS page_number
FROM crawl_runs
WHERE lower({_sql_clean('key_arg')}) = 'casenumber' AND {_sql_clean('case_arg')} IS NOT NULL
"""

_RUN_ARGS_SQL = f"""
a AS (
  SELECT run_id, started_at, lower({_sql_clean('key_arg')}) AS k, {_sql_clean('case_arg')} AS case_no,
         CAST(try_strptime({_TRIM.format('start_arg')}, '%Y-%m-%d') AS DATE) AS s,
         CAST(try_strptime({_TRIM.format('end_arg')}, '%Y-%m-%d') AS DATE) AS e,
         CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS today
  FROM crawl_runs),
k AS (SELECT * FROM (VALUES {_DATE_KEYS_SQL}) AS t(ki, filter_key))
"""

PLAN_RUN_REQUESTS_SQL = f"""
WITH {_RUN_ARGS_SQL},
r AS (
  SELECT a.*, CASE
    WHEN k = 'casenumber' AND case_no IS NOT NULL THEN 1
    WHEN k IN (SELECT lower(filter_key) FROM k) AND s IS NOT NULL THEN 2
    WHEN s IS NOT NULL AND e IS NOT NULL THEN 3
    ELSE 4 END AS rule
  FROM a),
sweep AS (
  SELECT run_id, CASE WHEN rule = 3 THEN s ELSE today END AS s0, CASE WHEN rule = 3 THEN e ELSE today END AS e0
  FROM r WHERE rule IN (3, 4)),
days AS (SELECT run_id, s0, unnest(generate_series(0, date_diff('day', s0, e0))) AS di FROM sweep WHERE s0 <= e0),
rows AS (
  SELECT run_id, 1 AS ordinal, 'CaseNumber' AS filter_key, 'Value' AS filter_strategy, CAST(NULL AS DATE) AS start_date,
         case_no AS case_number, today AS key_day FROM r WHERE rule = 1
  UNION ALL
  SELECT r.run_id, 1, k.filter_key, 'Day', r.s, NULL, r.s FROM r JOIN k ON r.k = lower(k.filter_key) WHERE r.rule = 2
  UNION ALL
  SELECT d.run_id, CAST(d.di * 7 + k.ki AS INTEGER), k.filter_key, 'Day', CAST(d.s0 + CAST(d.di AS INTEGER) AS DATE), NULL,
         CAST(d.s0 + CAST(d.di AS INTEGER) AS DATE)
  FROM days d JOIN k ON TRUE)
SELECT run_id, CAST(ordinal AS INTEGER) AS ordinal, 'MY' AS office_code, filter_key, filter_strategy, start_date,
       case_number, 1 AS page_number,
       'MY-' || filter_key || '-' || filter_strategy || '-' || strftime(key_day, '%Y-%m-%d') || '-1' AS unique_key
FROM rows
"""

MISSING_DAYS_SQL = f"""
WITH {_RUN_ARGS_SQL},
seeds AS (
  SELECT a.run_id, k.filter_key, CAST(a.s + CAST(di AS INTEGER) AS DATE) AS start_date
  FROM (SELECT *, unnest(generate_series(0, date_diff('day', s, e))) AS di FROM a
        WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e) a JOIN k ON TRUE),
ev AS (SELECT * REPLACE (CAST(coalesce(attempt, 0) AS SMALLINT) AS attempt) FROM navigation_events),
st AS (SELECT * FROM ev WHERE kind = 'start' QUALIFY row_number() OVER (PARTITION BY id, attempt ORDER BY seq) = 1),
en AS (SELECT * FROM ev WHERE kind = 'end' QUALIFY row_number() OVER (PARTITION BY id, attempt ORDER BY seq) = 1),
done AS (
  SELECT DISTINCT st.run_id, st.user_data['filterKey'] AS f_key, st.user_data['filterStrategy'] AS f_strategy,
         coalesce(st.user_data['pageNumber'], '1') AS f_page, st.user_data['filterValue'] AS f_value
  FROM st JOIN en ON en.id = st.id AND en.attempt = st.attempt WHERE en.outcome = 'Success'),
tried AS (
  SELECT DISTINCT run_id, user_data['filterKey'] AS f_key, user_data['filterStrategy'] AS f_strategy,
         coalesce(user_data['pageNumber'], '1') AS f_page, user_data['filterValue'] AS f_value
  FROM ev WHERE kind = 'start')
SELECT s.run_id, s.filter_key, s.start_date,
  EXISTS (SELECT 1 FROM tried t WHERE t.run_id = s.run_id AND t.f_key = s.filter_key AND t.f_strategy = 'Day'
          AND t.f_page = '1' AND t.f_value = strftime(s.start_date, '%Y-%m-%d') || 'T00:00:00.000Z') AS tried
FROM seeds s
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = s.run_id AND d.f_key = s.filter_key AND d.f_strategy = 'Day'
                  AND d.f_page = '1' AND d.f_value = strftime(s.start_date, '%Y-%m-%d') || 'T00:00:00.000Z')
"""


def sweep_progress(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Per date sweep: seeds, seeds searched, and seeds whose every result page was fetched.

    A seed (run, key, day) is searched when a captured result or no-results page answers it,
    and complete when the pages seen cover the page count the office reported (a search that
    reported no hits is complete once answered). ``share_complete`` is complete / seeds.
    """
    seeds = range_requests(runs).select("run_id", "filter_key", F.col("start_date").alias("day"))
    parsed = _parsed_listing(captures).select(*SEARCH, *CAPTURE_KEY, "page_number", "captured_at", "label", "hits", "hits_listed")
    totals = _totals(_listing_pages(parsed.dropDuplicates(CAPTURE_KEY))).where(F.col("filter_strategy") == "Day")
    totals = totals.select(
        "run_id", "filter_key", filter_day(F.col("filter_value")).alias("day"),
        (F.col("pages_seen") >= F.col("page_count")).alias("done"),
    ).groupBy("run_id", "filter_key", "day").agg(F.max(F.col("done").cast("int")).alias("done"))
    joined = seeds.join(totals, ["run_id", "filter_key", "day"], "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("seeds"),
        F.count("done").alias("searched"),
        F.coalesce(F.sum("done"), F.lit(0)).cast("bigint").alias("complete"),
    ).withColumn("share_complete", F.round(F.col("complete") / F.col("seeds"), 4))
