"""Captured pages: classification, detail-page fields, result hits and pager links.

All of these start from ``parse_pages`` (one Python parse per page). The parsed rows are
narrowed to the columns each job needs *before* copies of a capture are dropped, so the
de-duplication shuffle never carries HTML.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trademill.functions.text import clean, strip_text
from trademill.operators.htmlparse import DETAILS, parse_pages

CAPTURE_KEY = ["navigation_id", "attempt", "position"]
NO_RESULTS_TEXT = "Your search returned no results"
DETAIL_MARKER = "MainContent_divMainTab"
# A page labelled results carries the hit-count header and one labelled no_results carries the
# message dialog, so pages with neither text cannot be listings and are never parsed for them.
LISTING_MARKERS = ("hdrNbItems", "msgDialogModal")

_HITS_RE = r"(\d+(?:,\d{3})*)"


def page_label(parsed: DataFrame) -> Column:
    """The ordered page checks: no_results, error, detail, results, error, unrecognized."""
    header = F.col("items_header")
    return (
        F.when(F.col("no_results_text") == F.lit(NO_RESULTS_TEXT), "no_results")
        .when(F.col("error_dialog"), "error")
        .when(F.col("main_tab_visible"), "detail")
        .when(header.rlike(r"\d"), "results")
        .when(header.isNotNull(), "error")
        .otherwise("unrecognized")
    )


def _reported_hits(header: Column) -> Column:
    digits = F.regexp_replace(F.regexp_extract(F.coalesce(header, F.lit("")), _HITS_RE, 1), ",", "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def label_pages(parsed: DataFrame) -> DataFrame:
    """Add ``label``, ``hits`` and ``message`` to parsed pages."""
    label = page_label(parsed)
    return (
        parsed.withColumn("label", label)
        .withColumn("hits", F.when(F.col("label") == "results", _reported_hits(F.col("items_header"))))
        .withColumn(
            "message",
            F.when(
                (F.col("label") == "error") & F.col("error_dialog"), strip_text(F.col("dialog_message"))
            ).when(F.col("label") == "error", strip_text(F.col("items_header"))),
        )
    )


def classify_pages(captures: DataFrame) -> DataFrame:
    """One row per distinct capture: its label, reported hits and error message."""
    parsed = parse_pages(captures, keep=CAPTURE_KEY, details=())
    return (
        label_pages(parsed)
        .select(*CAPTURE_KEY, "label", "hits", "message")
        .dropDuplicates(CAPTURE_KEY)
    )


DETAIL_COLUMNS = [
    "title",
    "raw_application_number",
    "raw_registration_number",
    "raw_status",
    "raw_application_type",
    "raw_journal_number",
    "raw_psa_reference",
    "raw_status_date",
    "raw_application_date",
    "raw_publication_date",
    "raw_registration_date",
    "raw_issue_date",
    "raw_expiry_date",
    "raw_colors_claimed",
    "raw_disclaimer",
    "raw_characters",
    "raw_feature",
    "raw_transliteration",
    "raw_translation",
    "applicants",
    "representatives",
    "correspondents",
    "owners",
    "classifications",
    "documents",
    "doc_links",
    "histories",
]


def detail_pages(captures: DataFrame, fields: Collection[str] = DETAILS) -> DataFrame:
    """Distinct detail captures with their capture columns and raw detail fields; those not in ``fields`` are NULL.

    Only pages that can hold the detail tab are parsed: a plain substring test on the HTML,
    evaluated in the scan stage, skips result lists and dialogs before any Python runs.
    """
    keep = [c for c in captures.columns if c not in ("html", "screenshot")]
    candidates = captures.where(F.col("html").contains(DETAIL_MARKER))
    parsed = label_pages(parse_pages(candidates, keep=keep, details=fields))
    return (
        parsed.where(F.col("label") == "detail")
        .select(*keep, *DETAIL_COLUMNS)
        .dropDuplicates(CAPTURE_KEY)
    )


def extract_pages(captures: DataFrame) -> DataFrame:
    """One row per distinct detail capture: raw field texts and grid cells."""
    return detail_pages(captures).select(*CAPTURE_KEY, *DETAIL_COLUMNS)


def listing_candidates(captures: DataFrame) -> DataFrame:
    """Captures that can be result or no-results pages (a substring test in the scan stage)."""
    html = F.coalesce(F.col("html"), F.lit(""))
    cond = None
    for marker in LISTING_MARKERS:
        cond = html.contains(marker) if cond is None else cond | html.contains(marker)
    return captures.where(cond)


def result_pages(captures: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct captures labelled ``results``, with the named parsed columns."""
    keep = [c for c in captures.columns if c not in ("html", "screenshot")]
    parsed = label_pages(parse_pages(listing_candidates(captures), keep=keep, details=()))
    return (
        parsed.where(F.col("label") == "results")
        .select(*keep, "hits", *extra)
        .dropDuplicates(CAPTURE_KEY)
    )


def result_positions_of(results: DataFrame) -> DataFrame:
    """Hits listed on result pages, from rows carrying the parsed ``hits_listed`` column."""
    return (
        results.select(
            "navigation_id",
            "attempt",
            F.coalesce("page_number", F.lit(1)).alias("page_number"),
            F.explode("hits_listed").alias("hit"),
        )
        .select(
            "navigation_id",
            "attempt",
            (F.col("hit.n") + 1).alias("position"),
            "page_number",
            clean(F.col("hit.text")).alias("case_text"),
        )
        .dropDuplicates(CAPTURE_KEY)
    )


def result_positions(captures: DataFrame) -> DataFrame:
    """One row per hit listed on each captured result page, numbered from 1 in page order."""
    return result_positions_of(result_pages(captures, ["hits_listed"]))


def pager_links_of(results: DataFrame) -> DataFrame:
    """Linked page numbers of result pages carrying ``pager_links`` and ``pager_span``."""
    current = F.coalesce(
        F.nullif(F.regexp_extract(F.coalesce("pager_span", F.lit("")), r"(\d+)", 1), F.lit("")).try_cast("int"),
        F.lit(1),
    )
    link = F.col("link")
    number = F.nullif(F.regexp_extract(F.coalesce(link["href"], F.lit("")), r"Page\$(\d+)", 1), F.lit(""))
    return (
        results.select("navigation_id", "attempt", current.alias("current_page"), F.explode("pager_links").alias("link"))
        .where(~F.coalesce(link["text"], F.lit("")).contains("<<") & ~F.coalesce(link["text"], F.lit("")).contains(">>"))
        .select("navigation_id", "attempt", number.try_cast("int").alias("linked_page"), "current_page")
        .where(F.col("linked_page").isNotNull())
        .dropDuplicates(["navigation_id", "attempt", "linked_page"])
    )


def pager_links(captures: DataFrame) -> DataFrame:
    """Page numbers linked from each result page's pager, first and last arrows skipped."""
    return pager_links_of(result_pages(captures, ["pager_links", "pager_span"]))


def duplicate_listings(captures: DataFrame) -> DataFrame:
    """Result pages that list one case number more than once, with the positions it holds.

    A page lists at most a page size of hits, so each group is small.
    """
    hits = result_positions(captures).where(F.col("case_text").isNotNull())
    return (
        hits.groupBy("navigation_id", "attempt", "page_number", "case_text")
        .agg(F.count(F.lit(1)).alias("times"), F.sort_array(F.collect_list("position")).alias("positions"))
        .where(F.col("times") > 1)
    )


# --- parsed pages as a table -----------------------------------------------------------------
# Parsing is the one costly step; a deployment parses each capture once into this table and
# runs every page-derived job from it.

PARSED_EXTRA = ["label", "hits", "message"]


def parsed_captures(captures: DataFrame) -> DataFrame:
    """Every distinct capture with its capture columns, label and parsed fields (no HTML)."""
    keep = [c for c in captures.columns if c not in ("html", "screenshot")]
    parsed = label_pages(parse_pages(captures, keep=keep))
    return parsed.dropDuplicates(CAPTURE_KEY)


def details_of(parsed: DataFrame) -> DataFrame:
    """Detail-page rows of a parsed-pages table, shaped as ``detail_pages`` gives them."""
    keep = [c for c in parsed.columns if c in _CAPTURE_COLUMNS]
    return parsed.where(F.col("label") == "detail").select(*keep, *DETAIL_COLUMNS)


def results_of(parsed: DataFrame) -> DataFrame:
    """Result-page rows of a parsed-pages table, with hits and pager columns."""
    keep = [c for c in parsed.columns if c in _CAPTURE_COLUMNS]
    return parsed.where(F.col("label") == "results").select(*keep, "hits", "hits_listed", "pager_links", "pager_span")


_CAPTURE_COLUMNS = (
    "run_id", "request_seq", "navigation_id", "attempt", "captured_at", "office_code", "filter_key",
    "filter_strategy", "filter_value", "page_number", "position", "url",
)
