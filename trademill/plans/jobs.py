"""Ready-made jobs over a folder of crawl tables, one per report or table.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from ``folder`` and
returns a DataFrame; nothing is collected. Jobs that write (tables, JSON copies, blobs) have a
separate ``run_*`` function in ``trademill.plans.runs``; the functions here return what those
write. Parameters of a report (a year, a search key, a day) are keyword arguments with the
documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trademill.functions.dates import format_dmy, format_iso_date, format_iso_timestamp, find_date_in_text, parse_date_text
from trademill.functions.domains import domains_sql, enrich_domains
from trademill.functions.ids import id_day, id_folder, id_time, mint_id
from trademill.functions import timeutil
from trademill.functions.text import clean
from trademill.operators import archive
from trademill.operators import artifacts as art
from trademill.operators import images as img
from trademill.operators import likeness
from trademill.operators import marks as mk
from trademill.operators import monitoring
from trademill.operators import navigations as nav
from trademill.operators import pages as pg
from trademill.operators import register as reg
from trademill.operators import worklist as wl
from trademill.plans import stored_register as stored
from trademill.sources import wire
from trademill.sources.tables import materialize, read_table, scratch_folder

KEY3 = pg.CAPTURE_KEY


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# --- column functions ---------------------------------------------------------------------

RUN_ARG_COLUMNS = ["office_arg", "key_arg", "start_arg", "end_arg", "case_arg", "scan_date_arg"]


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run arguments with Unicode white space trimmed and empty text as NULL."""
    runs = _t(spark, folder, "crawl_runs")
    return runs.select("run_id", *[clean(F.col(c)).alias(c) for c in RUN_ARG_COLUMNS])


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw detail-page date fields read by the accepted whole-field formats."""
    d = pg.extract_pages(_t(spark, folder, "captures"))
    cols = {
        "status_date": "raw_status_date", "application_date": "raw_application_date",
        "registration_date": "raw_registration_date", "issue_date": "raw_issue_date", "expiry_date": "raw_expiry_date",
    }
    return d.select(*KEY3, *[parse_date_text(F.col(v)).alias(k) for k, v in cols.items()])


def extract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Publication dates found inside the raw publication text of detail pages."""
    d = pg.extract_pages(_t(spark, folder, "captures"))
    return d.select(*KEY3, find_date_in_text(F.col("raw_publication_date")).alias("publication_date"))


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Request dates and times as ISO date, day/month/year and ISO timestamp text."""
    r = wl.distinct_requests(_t(spark, folder, "requests"))
    return r.select(
        "seq",
        format_iso_date(F.col("start_date")).alias("start_iso"),
        format_dmy(F.col("start_date")).alias("start_dmy"),
        format_iso_timestamp(F.col("requested_at")).alias("requested_iso"),
    )


def time_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Time and day recovered from navigation ids, and an id minted from the first start event."""
    ev = _t(spark, folder, "navigation_events")
    ids = ev.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct("ts", "seq"), F.when(F.col("kind") == "start", F.col("seq"))).alias("s")
    )
    i = F.col("id")
    minted = F.when(F.col("s").isNotNull(), mint_id(F.col("s.ts"), F.col("s.seq").cast("string")))
    return ids.select(
        "id", id_time(i).alias("id_time"), id_day(i).alias("id_day"), id_folder(i).alias("id_folder"),
        minted.alias("minted"),
    )


def enrich_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host and registrable domain of every distinct URL in the event log and the captures."""
    urls = (
        _t(spark, folder, "navigation_events").select("url")
        .unionByName(_t(spark, folder, "captures").select("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    return enrich_domains(urls, "url", _t(spark, folder, "domain_suffixes")).select("url", "host", "domain")


def split_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Event times as whole UTC seconds plus milliseconds."""
    ev = _t(spark, folder, "navigation_events").dropDuplicates(["seq"]).select("seq", F.col("ts").alias("ts_second"))
    return timeutil.split_timestamps(ev, ["ts_second"]).select("seq", "ts_second", F.col("ts_second_ms").alias("ts_ms"))


# --- pages and marks -----------------------------------------------------------------------


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw field texts and grid cells of every distinct detail capture."""
    return pg.extract_pages(_t(spark, folder, "captures"))


def classify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct capture labelled no_results, error, detail, results or unrecognized."""
    return pg.classify_pages(_t(spark, folder, "captures"))


def result_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Hits listed on captured result pages, numbered from 1."""
    return pg.result_positions(_t(spark, folder, "captures"))


def pager_links(spark: SparkSession, folder: str) -> DataFrame:
    """Page numbers linked from each result page's pager."""
    return pg.pager_links(_t(spark, folder, "captures"))


def _page_marks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return mk.page_marks(_t(spark, folder, "captures"), *columns)


def mark_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Id, navigation, office, address parts and name of each mark."""
    m = _page_marks(spark, folder)
    m = mk.add_mark_domains(m, _t(spark, folder, "domain_suffixes"))
    return m.select(*KEY3, "id", "office_code", "url", "host", "domain", "name")


def mark_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Application and registration numbers and the other cleaned text fields."""
    return _page_marks(
        spark, folder, *KEY3, "application_number", "registration_number", "colors_claimed", "disclaimer", "characters",
        "transliteration", "translation",
    )


def mark_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status (with its fallback) and the single event map of each mark."""
    return _page_marks(spark, folder, *KEY3, "status_raw", "events")


def mark_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Status, application, publication, registration, issue and expiry dates of each mark."""
    return _page_marks(
        spark, folder, *KEY3, "status_date", "application_date", "publication_date", "registration_date", "issue_date", "expiry_date"
    )


def mark_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants with the country code split out of the address."""
    return _page_marks(spark, folder, *KEY3, "applicants")


def mark_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Agents with identifier, address and country code."""
    return _page_marks(spark, folder, *KEY3, "representatives")


def mark_correspondents(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses for service: name, four-line address, free-text country."""
    return _page_marks(spark, folder, *KEY3, "correspondents")


def mark_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Owners with the country code split out of the address."""
    return _page_marks(spark, folder, *KEY3, "owners")


def mark_classifications(spark: SparkSession, folder: str) -> DataFrame:
    """Nice classes and goods in page order."""
    return _page_marks(spark, folder, *KEY3, "classifications")


def mark_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Mark-nature text and the feature it maps to."""
    return _page_marks(spark, folder, *KEY3, "feature_raw", "feature")


def mark_histories(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with parsed times and dates."""
    return _page_marks(spark, folder, *KEY3, "histories")


def mark_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Search tags and the raw scrape record of each mark."""
    return _page_marks(spark, folder, *KEY3, "tags", "scrape")


def select_image(spark: SparkSession, folder: str) -> DataFrame:
    """The image document chosen on each detail page and its fetch address."""
    return _page_marks(spark, folder, *KEY3, "image_url", "image_name")


def resolve_image_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Each image's fetch outcome from its tries."""
    return img.resolve_image_fetches(_t(spark, folder, "image_fetches"))


def attach_images(spark: SparkSession, folder: str) -> DataFrame:
    """Each mark's image as base64 text, its content type and why it is missing."""
    m = _page_marks(spark, folder, *KEY3, "image_url")
    m = img.attach_images(m, img.resolve_image_fetches(_t(spark, folder, "image_fetches")))
    return m.select(*KEY3, "reproduction", "reproduction_content_type", "image_state")


def scan_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Archived pages and screenshots with env, day, owner id and kind."""
    return art.scan_artifacts(_t(spark, folder, "artifact_files"))


def attach_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored page and screenshot locations of each mark's navigation."""
    m = _page_marks(spark, folder, *KEY3)
    m = art.attach_artifacts(m, art.scan_artifacts(_t(spark, folder, "artifact_files")))
    return m.select(*KEY3, "content_location", "screenshot_location")


def archive_artifacts(spark: SparkSession, folder: str, root: str | None = None, env: str = art.DEFAULT_ENV) -> DataFrame:
    """Manifest of each navigation's page and screenshot keys (stored under ``root`` when given)."""
    return art.archive_artifacts(_t(spark, folder, "captures"), root, env)


def build_marks(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """The marks table rows (57 columns plus ``id_month``)."""
    return mk.build_marks(
        _t(spark, folder, "captures"), _t(spark, folder, "image_fetches"), _t(spark, folder, "artifact_files"),
        _t(spark, folder, "domain_suffixes"), clock,
    )


def apply_defaults(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Collection time, id date, record time and partition month of every mark."""
    m = mk.apply_defaults(_page_marks(spark, folder, "id"), clock)
    return m.select("id", id_time(F.col("id")).alias("id_time"), "collected_at", "id_date", "id_month", "recorded_at")


def to_wire(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Each mark as one JSON record in the wire format."""
    return wire.to_wire(build_marks(spark, folder, clock))


def export_marks_json(spark: SparkSession, folder: str, out: str | None = "marks-json", clock=None) -> DataFrame:
    """Mark records with their id day folder and file name (none without an output folder)."""
    return wire.export_marks_json(build_marks(spark, folder, clock), out)


def import_marks(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Mark JSON records loaded into typed rows, with the reason for any rejected record."""
    m = wire.import_marks(_t(spark, folder, "wire_records"), clock)
    return m.select(
        "path", "id", "collected_at", "office_code", "name", "application_number", "application_date",
        "registration_number", "registration_date", "publication_date", "expiry_date", "feature", "disclaimer",
        "classifications", "applicants", "owners", "histories", "events", "tags", "url", "host", "domain",
        "navigation_id", "id_date", "reject_reason",
    )


def extract_with_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages extracted with the built-in spec for every office present."""
    from trademill.operators.specs import extract_with_specs as run

    return run(_t(spark, folder, "captures"))


# --- register ------------------------------------------------------------------------------

def _register_marks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns of the marks, or all (same rows and ids as the table)."""
    added = {"collected_at": id_time(F.col("id")), "priorities": F.array().cast(mk.PRIORITY_ARRAY)}
    read = dict.fromkeys(["id", *(c for c in columns if c not in added)]) if columns else ()
    return _page_marks(spark, folder, *read).withColumns(added).select(*(columns or "*"))


def _register(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The register with the named columns only, since each one crosses the shuffle."""
    columns = dict.fromkeys(["id", "collected_at", *reg.REGISTER_KEY, *columns])
    return reg.current_register(_register_marks(spark, folder, *columns))


def current_register(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observation of each application."""
    shown = ["name", "feature", "application_date", "publication_date", "registration_date", "expiry_date", "status_raw"]
    return _register(spark, folder, *shown).select(*reg.REGISTER_KEY, "id", "collected_at", *shown, "observations")


def search_day(spark: SparkSession, folder: str, key: str = "ApplicationDate", day: str = "2023-03-21") -> DataFrame:
    """Register marks whose ``key`` date equals ``day``."""
    return reg.search_day(_register(spark, folder, reg.search_column(key)), key, day)


def search_range(
    spark: SparkSession, folder: str, key: str = "ApplicationDate", start: str = "2023-01-01", end: str = "2023-12-31"
) -> DataFrame:
    """Register marks whose ``key`` date lies within ``[start, end]``."""
    return reg.search_range(_register(spark, folder, reg.search_column(key)), key, start, end)


def search_case(spark: SparkSession, folder: str, number: str = "TM20167777700") -> DataFrame:
    """Register marks with the given application number."""
    return reg.search_case(_register(spark, folder, "name"), number)


def paginate(spark: SparkSession, folder: str, key: str = "ApplicationDate", size: int = 50) -> DataFrame:
    """Page number and position of every register hit of every day search."""
    return reg.paginate(_register(spark, folder, reg.search_column(key)), key, size)


def result_page(
    spark: SparkSession, folder: str, key: str = "ApplicationDate", day: str = "2023-03-21", page: int = 1, size: int = 50
) -> DataFrame:
    """Page ``page`` of one day search over the register."""
    return reg.result_page(_register(spark, folder, reg.search_column(key)), key, day, page, size)


def compute_coverage(spark: SparkSession, folder: str, source: str = "register", column: str = "application_date") -> DataFrame:
    """Per office: count, earliest and latest of a date column, and the last update."""
    return reg.compute_coverage(_register(spark, folder, column), source, column)


def build_coverages(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Coverage rows of the register per office and date column."""
    return reg.coverage_rows(_register(spark, folder, *reg.COVERAGE_COLUMNS), clock)


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of published status between consecutive observations of an application."""
    return reg.status_changes(_register_marks(spark, folder, *reg.REGISTER_KEY, "id", "collected_at", "events"))


def applicant_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant and country: register marks held, classes covered, first filing."""
    return reg.applicant_portfolios(_register(spark, folder, "application_date", "applicants", "classifications"))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Register marks per Nice class."""
    return reg.class_counts(_register(spark, folder, "classifications"))


def filings_by_feature_country(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Applications filed in ``year`` by feature and first applicant's country."""
    return reg.filings_by_feature_country(_register(spark, folder, "application_date", "feature", "applicants"), year)


def merge_register(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the imported Mark records, then the marks of captured pages, into a stored register, and return what it holds."""
    path = f"{scratch_folder(spark, 'register')}/merged"
    for delivery in (_imported_marks(spark, folder), _register_marks(spark, folder, *stored.REGISTER_COLUMNS)):
        stored.merge_register(spark, delivery, path)
    return stored.read_register(spark, path)


def _observed_marks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Marks of the detail pages of both the crawl and the watched applications: ``id`` and the named columns, or all."""
    m = mk.page_marks(_observed_captures(spark, folder), *(dict.fromkeys(["id", *columns]) if columns else ()))
    return m.withColumns({"collected_at": id_time(F.col("id")), "path": F.lit(None).cast("string")})


def _observed_captures(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "captures").unionByName(_t(spark, folder, "watch_captures"), allowMissingColumns=True)


def _imported_marks(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Good Mark records, one per id, with their path."""
    records = wire.import_marks(_t(spark, folder, "wire_records"), clock)
    return stored.one_per_id(records.where(F.col("reject_reason").isNull()).drop("reject_reason"))


def agent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of an application's agents between consecutive observations."""
    return reg.agent_changes(_observed_marks(spark, folder, *reg.REGISTER_KEY, "representatives"))


def compact_register(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the records, the crawl's marks and the watched ones into a register, compact it, merge
    the crawl's marks once more, and return what it holds."""
    work = scratch_folder(spark, "register")
    crawled = materialize(_register_marks(spark, folder, *stored.REGISTER_COLUMNS))
    watch = _t(spark, folder, "watch_captures").withColumn("run_id", F.lit(None).cast("string"))
    watched = mk.page_marks(watch, *reg.REGISTER_KEY, "id", "name").withColumn("collected_at", id_time(F.col("id")))
    for delivery in (_imported_marks(spark, folder), crawled, watched):
        stored.merge_register(spark, delivery, f"{work}/merged")
    stored.compact_register(spark, f"{work}/merged", f"{work}/compacted")
    stored.merge_register(spark, crawled, f"{work}/compacted")
    return stored.read_register(spark, f"{work}/compacted")


def _dated_states(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Observations with their status, as two deliveries: the pages, then the JSON records, many of them older."""
    pages = _observed_marks(spark, folder, *reg.REGISTER_KEY, "events", "registration_number", "expiry_date")
    records = wire.import_marks(_t(spark, folder, "wire_records")).where(F.col("reject_reason").isNull())
    status = reg.publication_status(F.col("events"))
    return [delivery.withColumn("status", status).select(*stored.HISTORY_INPUT) for delivery in (pages, records)]


def register_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods over which each application's status, registration number and expiry date held, stored delivery by delivery."""
    work = scratch_folder(spark, "history")
    for delivery in _dated_states(spark, folder):
        stored.add_history(spark, delivery, work)
    return stored.read_history(spark, work)


def recrawl_plan(spark: SparkSession, folder: str, budget: int = 100, as_of=None) -> DataFrame:
    """The day on which to look up each application again, those most likely to have changed unseen first."""
    pages, records = _dated_states(spark, folder)
    return reg.recrawl_plan(pages.unionByName(records), budget, as_of)


def refresh_reports(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Store every mark once and count the stored register by class, feature, status, country and year."""
    work = scratch_folder(spark, "reports")
    built = mk.build_marks(
        _observed_captures(spark, folder), _t(spark, folder, "image_fetches"), _t(spark, folder, "artifact_files"),
        _t(spark, folder, "domain_suffixes"), clock,
    )
    stored.add_marks(built.withColumn("path", F.lit(None).cast("string")), f"{work}/marks")
    stored.add_marks(materialize(_imported_marks(spark, folder, clock)), f"{work}/marks")
    stored.refresh_reports(spark, f"{work}/marks", f"{work}/reports")
    return stored.read_reports(spark, f"{work}/reports")


def similar_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Register marks with earlier marks of confusingly close wording in a shared class."""
    marks = _observed_marks(spark, folder, *reg.REGISTER_KEY, "application_date", "characters", "classifications")
    return likeness.similar_marks(reg.current_register(marks))


def goods_search(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` register marks whose goods match those of each watched application best."""
    register = reg.current_register(_observed_marks(spark, folder, *reg.REGISTER_KEY, "classifications"))
    watch = _t(spark, folder, "watch_captures").withColumn("run_id", F.lit(None).cast("string"))
    return likeness.goods_search(register, mk.page_marks(watch, "application_number"), k)


def party_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants, owners and representatives grouped by party, over all pages and good Mark records."""
    roles = ["applicants", "owners", "representatives"]
    names = [F.transform(role, lambda p: F.struct(p["name"].alias("name"), p["country"].alias("country"))) for role in roles]
    names = [F.coalesce(n, F.array().cast("array<struct<name:string,country:string>>")) for n in names]
    named = [
        marks.select("application_number", F.inline(F.concat(*names)))
        for marks in (_observed_marks(spark, folder, "application_number", *roles), _imported_marks(spark, folder))
    ]
    return likeness.party_clusters(named[0].unionByName(named[1]))


def distinct_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Different applicants per class, month and year of filing, from three deliveries."""
    work = scratch_folder(spark, "applicants")
    watch = _t(spark, folder, "watch_captures").withColumn("run_id", F.lit(None).cast("string"))
    used = ["application_date", "applicants", "classifications"]
    for delivery in (_page_marks(spark, folder, *used), mk.page_marks(watch, *used), _imported_marks(spark, folder)):
        stored.add_applicants(delivery, f"{work}/sketches")
    return stored.read_applicants(spark, f"{work}/sketches")


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Logged and archived page and screenshot locations: stored, missing or orphan."""
    return archive.reconcile_archive(_t(spark, folder, "navigation_events"), _t(spark, folder, "artifact_files"))


def reparse_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Mark fields read again from the archived detail pages."""
    return archive.rebuilt_marks(archive.archived_details(_t(spark, folder, "artifact_files")))


def parser_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the mark fields that vanished from applications that had them before."""
    fields = mk.page_fields(*monitoring.WATCHED_FIELDS)
    return monitoring.parser_drift(pg.detail_pages(_observed_captures(spark, folder), fields))


def uncaptured_marks(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Applications that result pages list but that were never captured, with a case lookup written for each."""
    results = pg.result_pages(_t(spark, folder, "captures"), ["hits_listed"])
    captured = _observed_marks(spark, folder, *reg.REGISTER_KEY).select(*reg.REGISTER_KEY)
    captured = captured.unionByName(_imported_marks(spark, folder).select(*reg.REGISTER_KEY))
    # Both written and returned: computed once.
    rows = materialize(monitoring.uncaptured_marks(results, captured))
    wl.case_lookups(rows, clock).write.parquet(f"{scratch_folder(spark, 'lookups')}/requests")
    return rows


# --- work lists ----------------------------------------------------------------------------


def range_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Date sweeps expanded into Day requests, one per day and date key."""
    return wl.range_requests(_t(spark, folder, "crawl_runs"))


def day_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One first-page Day request per run naming a date key and a start date."""
    return wl.day_requests(_t(spark, folder, "crawl_runs"))


def case_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One Value request per case lookup."""
    return wl.case_requests(_t(spark, folder, "crawl_runs"))


def plan_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Seed requests of every run by the first matching argument rule."""
    return wl.plan_run_requests(_t(spark, folder, "crawl_runs"))


def key_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The computed unique key of every queued request."""
    return wl.key_requests(_t(spark, folder, "requests"))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Reject reason or resolved dates and page of every queued request."""
    return wl.validate_requests(_t(spark, folder, "requests"))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One queued request per identity, the first enqueued winning."""
    return wl.dedupe_requests(_t(spark, folder, "requests"))


def child_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for the pages linked from captured result pages."""
    return wl.child_requests(_t(spark, folder, "captures"))


def unseen_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered page requests whose identity the run has not queued yet."""
    return wl.unseen_requests(wl.child_requests(_t(spark, folder, "captures")), _t(spark, folder, "requests"))


def result_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: reported hits, page count, hits listed and pages seen."""
    return wl.result_totals(_t(spark, folder, "captures"))


def search_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: reported hits against distinct marks extracted."""
    return wl.search_completeness(_t(spark, folder, "captures"))


def coverage_records(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """A coverage row per Day search from the total the office reported."""
    return wl.coverage_records(_t(spark, folder, "captures"), clock)


def next_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """Work still to do: valid and discovered requests, less duplicates and finished searches."""
    return wl.next_work_list(
        _t(spark, folder, "requests"), wl.child_requests(_t(spark, folder, "captures")),
        _t(spark, folder, "navigation_events"),
    )


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Date-sweep seeds whose first result page was never fetched successfully."""
    return wl.missing_days(_t(spark, folder, "crawl_runs"), _t(spark, folder, "navigation_events"))


def reachable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Search pages reachable from each run's seeds by pager links, with their depth."""
    from trademill.operators.reach import reachable_requests as run

    return run(_t(spark, folder, "requests"), _t(spark, folder, "captures"))


# --- navigations ---------------------------------------------------------------------------


def navigation_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Opening fields of each attempt."""
    return nav.navigation_starts(_t(spark, folder, "navigation_events"), _t(spark, folder, "domain_suffixes"))


def navigation_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Folded landing fields of each attempt."""
    return nav.navigation_landings(_t(spark, folder, "navigation_events"), _t(spark, folder, "domain_suffixes"))


def navigation_endings(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, end time, title, artifact keys and final address of each ended attempt."""
    return nav.navigation_endings(_t(spark, folder, "navigation_events"), _t(spark, folder, "domain_suffixes"))


def navigation_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Exception flag and fields of each attempt."""
    return nav.navigation_exceptions(_t(spark, folder, "navigation_events"))


def collect_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled URLs of each attempt in event order."""
    return nav.collect_urls(_t(spark, folder, "navigation_events"))


def response_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Typed timeout, status and body errors with their context."""
    return nav.response_errors(_t(spark, folder, "navigation_events"))


def label_attempts(spark: SparkSession, folder: str, max_attempts: int = nav.DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Attempts numbered per request and labelled with the retry limit."""
    return nav.label_attempts(_t(spark, folder, "navigation_events"), max_attempts)


def build_navigations(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """The navigations table rows: one per finished attempt."""
    return nav.build_navigations(_t(spark, folder, "navigation_events"), _t(spark, folder, "domain_suffixes"), clock)


def export_navigations_json(spark: SparkSession, folder: str, out: str | None = "navigations-json", clock=None) -> DataFrame:
    """Navigation records with their id day folder and file name (none without an output folder)."""
    return wire.export_navigations_json(build_navigations(spark, folder, clock), out)


def import_navigations(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Navigation JSON records loaded into typed rows, with the reason for any rejected record."""
    n = wire.import_navigations(_t(spark, folder, "wire_records"), clock)
    return n.select(
        "path", "id", "attempt", "outcome", "started_at", "started_at_ms", "ended_at", "ended_at_ms", "url", "host",
        "domain", "method", "redirected", "tags", "collected_urls", "exception_present", "id_date", "reject_reason",
    )


def import_coverages(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Coverage JSON records loaded into typed rows, with the reason for any rejected record."""
    c = wire.import_coverages(_t(spark, folder, "wire_records"), clock)
    return c.select(
        "path", "id", "collected_at", "source", "office_code", "updated_at", "records_count", "earliest_date",
        "latest_date", "navigation_id", "id_date", "reject_reason",
    )


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily crawl report."""
    return nav.crawl_health(_t(spark, folder, "navigation_events"))


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """The most attempts open at once, per run and day and over all runs."""
    return monitoring.peak_concurrency(_t(spark, folder, "navigation_events"))


def error_templates(spark: SparkSession, folder: str, variants: int = 10) -> DataFrame:
    """Exceptions grouped by the fixed words of their messages."""
    return monitoring.error_templates(_t(spark, folder, "navigation_events"), variants)


def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose last attempt failed for good, ready to queue again."""
    return nav.retry_backlog(_t(spark, folder, "navigation_events"))


def navigation_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root navigation and depth of every navigation's parent chain."""
    return nav.navigation_roots(_t(spark, folder, "navigation_events"))


def mark_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The attempt that produced each mark, with its parent."""
    marks = _page_marks(spark, folder, "id", "navigation_id")
    # The finished attempts, as the navigations table holds them; only ids and times are needed.
    navs = nav.attempt_fields(nav.fold_attempts(_t(spark, folder, "navigation_events"))).where("has_end")
    return nav.mark_lineage(marks, navs)


def export_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Page and screenshot of the last failed or retried attempt of each request."""
    events = _t(spark, folder, "navigation_events")
    navs = nav.attempt_fields(nav.fold_attempts(events)).where("has_end")
    attempts = navs.select("id", "attempt", "request_id", "outcome", "content_location", "screenshot_location")
    out = art.failure_exports(attempts, _t(spark, folder, "artifact_files"))
    return out.select("request_id", "kind", "navigation_id", "attempt", "file_name", "bytes")


# --- streams -------------------------------------------------------------------------------


def stream_dedupe_requests(spark: SparkSession, folder: str, delay: str = "1 hour") -> DataFrame:
    """Run the request queue through the streaming de-duplication and return what it emitted."""
    from trademill.streaming import streams

    work = scratch_folder(spark, "stream-requests")
    schema = _t(spark, folder, "requests").schema
    q = streams.start_request_dedupe(
        spark, streams.one_file_glob(folder, "requests"), schema, f"{work}/out", f"{work}/checkpoint", delay
    )
    q.awaitTermination()
    empty = spark.createDataFrame([], schema).select("run_id", "unique_key", "case_number", "requested_at")
    return streams.read_output(spark, f"{work}/out", empty).select("run_id", "unique_key", "case_number", "requested_at")


def stream_navigations(spark: SparkSession, folder: str, timeout_seconds: int = 12_000) -> DataFrame:
    """Run the event log through the streaming navigation fold and return the final rows."""
    from trademill.streaming import streams

    work = scratch_folder(spark, "stream-navigations")
    schema = _t(spark, folder, "navigation_events").schema
    q = streams.start_navigation_stream(
        spark, streams.one_file_glob(folder, "navigation_events"), schema, f"{work}/out", f"{work}/checkpoint"
    )
    q.awaitTermination()
    rows = streams.read_navigations(spark, f"{work}/out", timeout_seconds, events=_t(spark, folder, "navigation_events"))
    return rows.select(
        "id", "attempt", "outcome", "started_at", "ended_at", "url", "status_code", "landing_url", "redirected",
        "exception_present",
    )


def stalled_attempts(spark: SparkSession, folder: str, limit_seconds: int = 12_000) -> DataFrame:
    """Run the event log through the stall alarms and return those that stand: attempts that exceeded their time limit."""
    from trademill.streaming import stalls, streams

    work = scratch_folder(spark, "stalls")
    schema = _t(spark, folder, "navigation_events").schema
    source = streams.one_file_glob(folder, "navigation_events")
    stalls.start_stall_alarms(spark, source, schema, f"{work}/out", f"{work}/checkpoint", limit_seconds).awaitTermination()
    return stalls.read_stalled(spark, f"{work}/out")


def stream_marks(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Run captures through the streaming marks build and return the final marks table."""
    from trademill.streaming import streams

    work = scratch_folder(spark, "stream-marks")
    schema = _t(spark, folder, "captures").schema
    q = streams.start_mark_stream(
        spark, streams.one_file_glob(folder, "captures"), schema, f"{work}/marks", f"{work}/rejects",
        f"{work}/checkpoint", _t(spark, folder, "image_fetches"), _t(spark, folder, "artifact_files"),
        _t(spark, folder, "domain_suffixes"), json_folder=f"{work}/json", clock=clock,
    )
    q.awaitTermination()
    empty = spark.createDataFrame([], build_marks(spark, folder, clock).schema)
    return streams.read_output(spark, f"{work}/marks", empty).select(
        "id", "navigation_id", "application_number", "collected_at", "name", "status_date", "application_date", "id_date"
    )


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------
# Independent statements of the column jobs above; tests compare the jobs with them.

_SQL_TRIM = r"nullif(regexp_replace({0}, '^[\s\p{{Z}}\x{{FEFF}}]+|[\s\p{{Z}}\x{{FEFF}}]+$', '', 'g'), '')"

CLEAN_TEXT_SQL = "SELECT run_id, " + ", ".join(
    f"{_SQL_TRIM.format(c)} AS {c}" for c in RUN_ARG_COLUMNS
) + " FROM crawl_runs"

FORMAT_DATES_SQL = """
SELECT seq, strftime(start_date, '%Y-%m-%d') AS start_iso, strftime(start_date, '%d/%m/%Y') AS start_dmy,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS requested_iso
FROM requests
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""

SPLIT_TIMESTAMPS_SQL = """
SELECT seq, date_trunc('second', ts) AS ts_second, CAST(epoch_ms(ts) % 1000 AS INTEGER) AS ts_ms
FROM navigation_events
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""


# --- reports of the crawl team's own --------------------------------------------------------


def agent_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per representative: register marks, applicants served, classes and latest filing."""
    m = _page_marks(spark, folder).withColumn("collected_at", id_time(F.col("id")))
    register = reg.current_register(
        m.select("id", "collected_at", "office_code", "application_number", "application_date", "applicants",
                 "representatives", "classifications")
    )
    return reg.agent_workload(register)


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Result pages listing one case number more than once."""
    return pg.duplicate_listings(_t(spark, folder, "captures"))


def attempt_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily attempt durations by outcome."""
    return nav.attempt_latency(_t(spark, folder, "navigation_events"))


def stale_register(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Applications whose latest observation is more than ``days`` days behind the newest one."""
    # Read twice (the newest time, then the rows): computed once.
    register = materialize(_register(spark, folder).select("office_code", "application_number", "id", "collected_at"))
    return reg.stale_register(register, days)


def sweep_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per date sweep: seeds, seeds searched and seeds fully fetched."""
    return wl.sweep_progress(_t(spark, folder, "crawl_runs"), _t(spark, folder, "captures"))


def class_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Register applications per Nice class and month of filing."""
    return reg.class_trends(_register(spark, folder, "application_date", "classifications"))


def image_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Register marks per office and filing month by image state."""
    m = _page_marks(spark, folder).withColumn("collected_at", id_time(F.col("id")))
    m = img.attach_images(
        m.select(*KEY3, "id", "collected_at", "office_code", "application_number", "application_date", "image_url"),
        img.resolve_image_fetches(_t(spark, folder, "image_fetches"), bodies=False),
    )
    return reg.image_coverage(m.drop("image_url", "reproduction", "reproduction_content_type"))

ENRICH_DOMAINS_SQL = domains_sql("SELECT url FROM navigation_events UNION ALL SELECT url FROM captures")
