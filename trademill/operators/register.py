"""The current register and the searches and reports over it.

Each visit mints a new mark, so one application appears many times; the register keeps the
latest observation per ``(office_code, application_number)``. It is one grouped ``max_by``,
partially aggregated before the shuffle, so an application looked up thousands of times costs
one row per map task, not one hot task. Marks without an application number are all kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trademill.functions.ids import mint_id
from trademill.functions.timeutil import utc_date
from trademill.operators.marks import clock_literal
from trademill.operators.ranking import global_rank, grouped_rank
from trademill.sources.tables import materialize

REGISTER_KEY = ["office_code", "application_number"]

# Search filter keys and the register column each one searches.
SEARCH_COLUMNS = {
    "ApplicationDate": "application_date",
    "AcceptanceDate": None,
    "PriorityDate": "priorities",
    "PublicationDate": "publication_date",
    "RegistrationDate": "registration_date",
    "RenewalDueDate": "expiry_date",
    "CertificateIssueDate": "issue_date",
    "CaseNumber": "application_number",
}

# Date columns a coverage row can describe.
COVERAGE_COLUMNS = ("application_date", "publication_date", "registration_date", "issue_date", "expiry_date")


def current_register(marks: DataFrame) -> DataFrame:
    """Latest observation per application (latest ``collected_at``, then larger ``id``).

    Keeps every column of ``marks`` plus ``status_raw`` (from the scrape record, when present)
    and ``observations``, the number of marks of the key (1 for marks without a number).
    """
    cols = [c for c in marks.columns]
    if "status_raw" not in cols and "scrape" in cols:
        marks = marks.withColumn("status_raw", F.get_json_object("scrape", "$.status_raw"))
        cols.append("status_raw")
    # Marks without a number are their own group: the id stands in for the number.
    lone = F.when(F.col("application_number").isNull(), F.col("id"))
    latest = marks.groupBy(*REGISTER_KEY, lone.alias("__lone")).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("collected_at", "id")).alias("m"),
        F.count(F.lit(1)).alias("observations"),
    )
    # The keys come from the grouping, so that a filter on them runs before the shuffle.
    return latest.select(*[F.col(c if c in REGISTER_KEY else "m." + c).alias(c) for c in cols], "observations")


def search_column(key: str, column: str | None = None) -> str:
    """The register column that a search by ``key`` looks at; ``column`` overrides it."""
    if key not in SEARCH_COLUMNS:
        raise ValueError(f"unknown search key {key!r}")
    col = column or SEARCH_COLUMNS[key]
    if col is None:
        raise ValueError(f"search key {key} has no register column; pass one")
    return col


def _priority_dates() -> Column:
    return F.transform(F.coalesce(F.col("priorities"), F.array()), lambda p: p["date"])


def _lit_date(day) -> Column:
    return F.lit(dt.date.fromisoformat(day) if isinstance(day, str) else day)


def search_day(register: DataFrame, key: str, day, column: str | None = None) -> DataFrame:
    """Register rows whose ``key`` date equals ``day``, ranked by office, number and id."""
    col = search_column(key, column)
    d = _lit_date(day)
    if col == "priorities":
        matched = register.where(F.exists(_priority_dates(), lambda x: x == d)).withColumn("matched_date", d)
    else:
        matched = register.where(F.col(col) == d).withColumn("matched_date", F.col(col))
    ranked = global_rank(
        matched.select("id", "office_code", "application_number", "matched_date"),
        ["office_code", "application_number", "id"],
    )
    return ranked.select("id", "office_code", "application_number", "matched_date", "rank")


def search_range(register: DataFrame, key: str, start, end, column: str | None = None) -> DataFrame:
    """Register rows whose ``key`` date lies in ``[start, end]``; start after end gives none."""
    col = search_column(key, column)
    s, e = _lit_date(start), _lit_date(end)
    if col == "priorities":
        inside = F.filter(_priority_dates(), lambda x: x.between(s, e))
        matched = register.withColumn("matched_date", F.array_min(inside)).where(F.col("matched_date").isNotNull())
    else:
        matched = register.where(F.col(col).between(s, e)).withColumn("matched_date", F.col(col))
    ranked = global_rank(
        matched.select("id", "office_code", "application_number", "matched_date"),
        ["office_code", "application_number", "id"],
    )
    return ranked.select("id", "office_code", "application_number", "matched_date", "rank")


def search_case(register: DataFrame, number: str) -> DataFrame:
    """Register rows whose application number equals ``number`` (trimmed) exactly."""
    wanted = number.strip()
    return register.where(F.col("application_number") == F.lit(wanted)).select(
        "id", "office_code", "application_number", "name", "collected_at"
    )


def paginate(register: DataFrame, key: str = "ApplicationDate", size: int = 50, column: str | None = None) -> DataFrame:
    """Page number and position of every register hit of every day search of ``key``.

    A search is one date value. Ranks come from ``grouped_rank``, so a date that holds a large
    share of the register is still numbered across many tasks.
    """
    col = search_column(key, column)
    if col == "priorities":
        rows = register.select("id", "office_code", "application_number", F.explode(F.array_distinct(_priority_dates())).alias("search_day"))
    else:
        rows = register.select("id", "office_code", "application_number", F.col(col).alias("search_day"))
    rows = rows.where(F.col("search_day").isNotNull())
    ranked = grouped_rank(rows, ["search_day"], ["office_code", "application_number", "id"])
    r = F.col("rank")
    return ranked.select(
        "id",
        "search_day",
        "rank",
        (F.floor((r - 1) / size) + 1).cast("int").alias("page_number"),
        (F.pmod(r - 1, F.lit(size)) + 1).cast("int").alias("position"),
    )


def result_page(register: DataFrame, key: str, day, page: int = 1, size: int = 50, column: str | None = None) -> DataFrame:
    """Page ``page`` of the day search of ``key`` on ``day``."""
    lo, hi = (page - 1) * size, page * size
    hits = search_day(register, key, day, column)
    return hits.where((F.col("rank") > lo) & (F.col("rank") <= hi)).select(
        "id", "application_number", "rank", (F.col("rank") - lo).cast("int").alias("position")
    )


def compute_coverage(register: DataFrame, source: str = "register", column: str = "application_date") -> DataFrame:
    """Per office: how many rows carry ``column``, its earliest and latest value, last update."""
    return register.groupBy("office_code").agg(
        F.lit(source).alias("source"),
        F.count(column).alias("records_count"),
        F.min(column).alias("earliest_date"),
        F.max(column).alias("latest_date"),
        F.max("collected_at").alias("updated_at"),
    )


def coverage_rows(register: DataFrame, clock=None) -> DataFrame:
    """One coverage row per office and date column (``source`` = ``register:{column}``)."""
    aggs = []
    for c in COVERAGE_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.min(c).alias(f"{c}__lo"),
            F.max(c).alias(f"{c}__hi"),
            F.max(F.when(F.col(c).isNotNull(), F.col("collected_at"))).alias(f"{c}__up"),
        ]
    per_office = register.groupBy("office_code").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f"register:{c}").alias("source"),
                F.col(f"{c}__n").alias("records_count"),
                F.col(f"{c}__lo").alias("earliest_date"),
                F.col(f"{c}__hi").alias("latest_date"),
                F.col(f"{c}__up").alias("updated_at"),
            )
            for c in COVERAGE_COLUMNS
        ]
    )
    now = clock_literal(clock)
    out = per_office.select("office_code", F.explode(rows).alias("r")).select("office_code", "r.*")
    return out.select(
        mint_id(now, F.concat_ws("|", F.col("office_code"), F.col("source"))).alias("id"),
        now.alias("collected_at"),
        "source",
        "office_code",
        "updated_at",
        F.col("records_count").cast("bigint").alias("records_count"),
        "earliest_date",
        "latest_date",
        F.lit(None).cast("string").alias("navigation_id"),
    )


def publication_status(events: Column) -> Column:
    """The ``publication_status`` entry of a mark's first event, NULL when absent."""
    return F.try_element_at(F.try_element_at(events, F.lit(1)), F.lit("publication_status"))


def with_previous(observations: DataFrame) -> DataFrame:
    """Each observation's ``value`` with ``prev``, the id and value of the application's previous one (NULL for its first).

    Observations are windowed per application *and day*, so a much-watched application is
    spread over many tasks. Inside a day, each row compares with the row before it. Across
    days, only each day's first and last rows (at most two per application and day) are
    windowed per application, and a day's first row compares with the previous day's last.
    Both parts read the same shuffle, which Spark reuses.
    """
    obs = observations.where(F.col("application_number").isNotNull()).select(
        *REGISTER_KEY, "id", "collected_at", "value", utc_date(F.col("collected_at")).alias("day")
    )
    in_day = Window.partitionBy(*REGISTER_KEY, "day").orderBy("collected_at", "id")
    rows = obs.select(
        "*",
        F.lag(F.struct("id", "value")).over(in_day).alias("prev"),
        F.lead("id").over(in_day).alias("next_id"),
    )
    within = rows.where(F.col("prev").isNotNull())
    edges = rows.where(F.col("prev").isNull() | F.col("next_id").isNull())
    across = Window.partitionBy(*REGISTER_KEY).orderBy("collected_at", "id")
    first_rows = edges.withColumn("prev_edge", F.lag(F.struct("id", "value")).over(across)).where(F.col("prev").isNull())
    cols = [*REGISTER_KEY, "day", "id", "collected_at", "value"]
    return within.select(*cols, "prev").unionByName(first_rows.select(*cols, F.col("prev_edge").alias("prev")))


def _value_changes(observations: DataFrame) -> DataFrame:
    """Observations whose ``value`` differs from that of the application's previous one, ``prev``."""
    return with_previous(observations).where(F.col("prev").isNotNull() & ~F.col("prev.value").eqNullSafe(F.col("value")))


def _change_columns(changes: DataFrame, name: str) -> DataFrame:
    return changes.select(
        *REGISTER_KEY,
        F.col("id").alias("to_id"),
        F.col("prev.id").alias("from_id"),
        F.col("prev.value").alias(f"from_{name}"),
        F.col("value").alias(f"to_{name}"),
        F.col("collected_at").alias("changed_at"),
    )


def status_changes(marks: DataFrame) -> DataFrame:
    """Each change of published status between consecutive observations of an application."""
    return _change_columns(_value_changes(marks.withColumn("value", publication_status(F.col("events")))), "status")


def agent_changes(marks: DataFrame) -> DataFrame:
    """Each change of an application's set of agents between consecutive observations.

    An agent is known by its identifier, or by its name where it has none.
    """
    agents = F.transform("representatives", lambda r: F.coalesce(r["identifier"], r["name"]))
    known = F.sort_array(F.array_distinct(F.array_compact(F.coalesce(agents, F.array().cast("array<string>")))))
    return _change_columns(_value_changes(marks.withColumn("value", known)), "agents")


# What a period of an application's history holds unchanged.
HISTORY_VALUES = ["status", "registration_number", "expiry_date"]


def _joined_periods(periods: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbouring periods of equal ``value`` inside each group of ``within``."""
    order = Window.partitionBy(*within).orderBy("valid_from")
    begins = ~F.col("value").eqNullSafe(F.lag("value").over(order))
    numbered = periods.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*within, "run").agg(
        F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen"),
        F.any_value("value").alias("value"), F.sum("observations").alias("observations"),
    )


def _periods(observations: DataFrame) -> DataFrame:
    """The periods over which ``HISTORY_VALUES`` held, from their first observation to their last.

    Of several observations at one moment the one with the largest id counts, then the greatest
    ``path``. Periods are joined within each day first, so that a much-watched application brings
    only its changes and one row a day to the window over all its days.
    """
    moments = observations.where(F.col("application_number").isNotNull()).groupBy(*REGISTER_KEY, "collected_at").agg(
        F.max_by(F.struct(*HISTORY_VALUES), F.struct("id", "path")).alias("value")
    )
    periods = moments.select(
        *REGISTER_KEY, utc_date(F.col("collected_at")).alias("day"), F.col("collected_at").alias("valid_from"),
        F.col("collected_at").alias("last_seen"), "value", F.lit(1).cast("bigint").alias("observations"),
    )
    return _joined_periods(_joined_periods(periods, [*REGISTER_KEY, "day"]), REGISTER_KEY)


def register_history(observations: DataFrame) -> DataFrame:
    """The periods over which each application's status, registration number and expiry date held."""
    later = F.lead("valid_from").over(Window.partitionBy(*REGISTER_KEY).orderBy("valid_from"))
    return _periods(observations).select(*REGISTER_KEY, "valid_from", later.alias("valid_to"), "value.*", "observations")


def recrawl_plan(observations: DataFrame, budget: int = 100, as_of: dt.datetime | None = None) -> DataFrame:
    """The day on which to look up each application again, ``budget`` lookups a day, likely changes first.

    An application's rate of change is the number of its periods over the days it was watched, with 30
    days added so that a short watch does not count for much. Times the days since it was last seen, that
    gives ``expected_changes``. ``as_of`` (UTC) is the latest observation's time if not given.
    """
    seen = _periods(observations).groupBy(*REGISTER_KEY).agg(
        (F.count(F.lit(1)) - 1).alias("changes"), F.min("valid_from").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    # Read twice (the newest time, then the rows): computed once.
    seen = materialize(seen)
    now = seen.agg(F.max("last_seen").alias("now")) if as_of is None else seen.sparkSession.range(1).select(clock_literal(as_of).alias("now"))

    def days(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)

    expected = (F.col("changes") + 1) * days("last_seen", "now") / (30 + days("first_seen", "last_seen"))
    rows = seen.join(F.broadcast(now)).withColumn("expected_changes", expected)  # now is one row
    ranked = global_rank(rows, [F.round("expected_changes", 6).desc(), *REGISTER_KEY], "place")
    day = F.date_add(utc_date(F.col("now")), F.ceil(F.col("place") / budget).cast("int"))
    return ranked.select(
        *REGISTER_KEY, "changes", "last_seen", "expected_changes", F.col("place").cast("bigint").alias("place"), day.alias("planned_for")
    )


def standing_reports(register: DataFrame) -> DataFrame:
    """Register marks and their latest filing by class, feature, status, applicant country and year.

    A mark that lists an item several times counts once, one without any counts under NULL. All
    reports come from one pass and one aggregation.
    """
    reports = {
        "class": F.col("classifications.nice_class"),
        "feature": F.array("feature"),
        "status": F.transform("events", lambda e: F.try_element_at(e, F.lit("publication_status"))),
        "applicant_country": F.col("applicants.country"),
        "filing_year": F.array(F.date_format("application_date", "yyyy")),
    }

    def items(report: str, values: Column) -> Column:
        found = F.array_distinct(F.array_compact(values))
        found = F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string")))
        return F.transform(found, lambda v: F.struct(F.lit(report).alias("report"), v.alias("item")))

    rows = register.select("application_date", F.explode(F.concat(*(items(*r) for r in reports.items()))).alias("i"))
    return rows.groupBy("i.report", "i.item").agg(
        F.count(F.lit(1)).alias("marks"), F.max("application_date").alias("latest_filing")
    )


def applicant_portfolios(register: DataFrame) -> DataFrame:
    """Per applicant (name, country): register marks held, distinct classes, first filing.

    One pass: each mark is exploded by applicant and then by class (a handful each), and a
    single aggregation counts distinct marks and classes.
    """
    held = (
        register.select("id", "application_date", "classifications", F.explode("applicants").alias("a"))
        .where(F.col("a.name").isNotNull())
        .select(
            F.col("a.name").alias("name"), F.col("a.country").alias("country"), "id", "application_date",
            F.explode_outer("classifications.nice_class").alias("nice_class"),
        )
    )
    return held.groupBy("name", "country").agg(
        F.count_distinct("id").alias("marks"),
        F.count_distinct("nice_class").alias("classes"),
        F.min("application_date").alias("first_filed"),
    )


def class_counts(register: DataFrame) -> DataFrame:
    """Register marks per Nice class text (a mark listing a class twice counts once)."""
    return (
        register.select("id", F.explode("classifications.nice_class").alias("nice_class"))
        .groupBy("nice_class")
        .agg(F.count_distinct("id").alias("marks"))
    )


def filings_by_feature_country(register: DataFrame, year: int = 2023) -> DataFrame:
    """Applications filed in ``year`` by feature and first applicant's country."""
    first_country = F.try_element_at(F.col("applicants"), F.lit(1))["country"]
    return (
        register.where(F.year("application_date") == year)
        .groupBy("feature", first_country.alias("country"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )


def merged_register(observations: DataFrame) -> DataFrame:
    """Register over observations from any number of batches; ``observations`` counts distinct ids.

    Batches may repeat: an observation seen twice is counted once, so replaying a batch
    changes nothing and batch order does not matter.
    """
    lone = F.when(F.col("application_number").isNull(), F.col("id"))
    latest = observations.groupBy(*REGISTER_KEY, lone.alias("__lone")).agg(
        F.max_by(F.struct("id", "collected_at", "name"), F.struct("collected_at", "id")).alias("m"),
        F.count_distinct("id").alias("observations"),
    )
    return latest.select(*REGISTER_KEY, "m.id", "m.collected_at", "m.name", "observations")


def agent_workload(register: DataFrame) -> DataFrame:
    """Per representative (name, identifier): register marks, applicants served, classes, latest filing.

    Each mark is exploded by agent and then once more by a tagged list of its applicants and
    classes (applicants plus classes rows, not their product); one aggregation counts the
    distinct values, map-side first, so an agent holding much of the register is not one hot task.
    """
    pair = "array<struct<k:string,v:string>>"
    tagged = F.concat(
        F.coalesce(F.transform("applicants", lambda a: F.struct(F.lit("a").alias("k"), a["name"].alias("v"))).cast(pair),
                   F.array().cast(pair)),
        F.coalesce(F.transform("classifications", lambda c: F.struct(F.lit("c").alias("k"), c["nice_class"].alias("v"))).cast(pair),
                   F.array().cast(pair)),
    )
    rows = (
        register.select("id", "application_date", tagged.alias("tagged"), F.explode("representatives").alias("r"))
        .where(F.col("r.name").isNotNull())
        .select(
            F.col("r.name").alias("name"), F.col("r.identifier").alias("identifier"), "id", "application_date",
            F.explode_outer("tagged").alias("t"),
        )
    )
    return rows.groupBy("name", "identifier").agg(
        F.count_distinct("id").alias("marks"),
        F.count_distinct(F.when(F.col("t.k") == "a", F.col("t.v"))).alias("applicants"),
        F.count_distinct(F.when(F.col("t.k") == "c", F.col("t.v"))).alias("classes"),
        F.max("application_date").alias("latest_filed"),
    )


def image_coverage(marks: DataFrame) -> DataFrame:
    """Per office and month of filing: register marks by the state of their image.

    ``marks`` carries ``image_state`` (``attach_images``); the register keeps each
    application's latest observation, so a later successful fetch counts.
    """
    register = current_register(marks)
    month = F.date_format("application_date", "yyyy-MM")
    return register.groupBy("office_code", month.alias("filed_month")).agg(
        F.count(F.lit(1)).alias("marks"),
        *[F.count(F.when(F.col("image_state") == s, 1)).alias(s) for s in
          ("ok", "http_error", "exhausted", "pending", "no_fetch", "no_image")],
    )


def stale_register(register: DataFrame, days: int = 30) -> DataFrame:
    """Register rows whose latest observation is more than ``days`` days older than the newest
    observation of the register, with their age in days: the case lookups to queue again.

    The newest observation time is one number (a global ``max``, partially aggregated), taken
    from the data itself, so the result does not depend on when the job runs. ``register`` is
    read twice; pass a materialized one when it is costly to compute.
    """
    newest = register.agg(F.max("collected_at")).first()[0]
    if newest is None:
        return register.select("office_code", "application_number", "id", "collected_at").withColumn(
            "age_days", F.lit(None).cast("int")
        ).where(F.lit(False))
    age = (F.lit(int(newest.timestamp() * 1000)) - F.unix_millis("collected_at")) / F.lit(86_400_000)
    return register.where(F.col("application_number").isNotNull()).select(
        "office_code", "application_number", "id", "collected_at", F.floor(age).cast("int").alias("age_days"), age.alias("age")
    ).where(F.col("age") > days).drop("age")


def class_trends(register: DataFrame) -> DataFrame:
    """Per Nice class and month of filing: applications in the register (each counted once)."""
    return (
        register.where(F.col("application_date").isNotNull())
        .select("id", F.date_format("application_date", "yyyy-MM").alias("filed_month"),
                F.explode("classifications.nice_class").alias("nice_class"))
        .groupBy("nice_class", "filed_month")
        .agg(F.count_distinct("id").alias("applications"))
    )
