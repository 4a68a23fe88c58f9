"""Detail pages to trademark observations (the ``marks`` table).

Every function here is a native projection over ``detail_pages`` rows; the one Python step is
the page parse before them. ``mark_columns`` applies them all in a single projection, so one
parse feeds every column, and ``build_marks`` then adds the image and artifact joins and the
stored defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trademill.functions.dates import find_date_in_text, parse_date_text, parse_stripped_timestamp
from trademill.functions.domains import add_domain, url_host
from trademill.functions.ids import id_day, id_month, id_time, mint_id
from trademill.functions.text import clean, strip_text
from trademill.functions.timeutil import utc_date
from trademill.operators.pages import CAPTURE_KEY, detail_pages

PARTY = "struct<name:string,identifier:string,address:string,country:string>"
PARTY_ARRAY = f"array<{PARTY}>"
CLASS_ARRAY = "array<struct<nice_class:string,local_class:string,description:string>>"
PRIORITY_ARRAY = "array<struct<serial_number:string,date:date,office_code:string,data:string>>"
DESIGNATION_ARRAY = "array<struct<office_code:string,identifier:string,date:date,under_office_code:string>>"
HISTORY_ARRAY = (
    "array<struct<type:string,timestamp:timestamp,description:string,"
    "publication_id:string,publication_date:date>>"
)

# The 57 stored columns of a mark, in table order (``id_month`` is the partition column).
MARK_COLUMNS = [
    "id", "collected_at", "office_code", "status", "status_date", "feature", "effect", "st13",
    "name", "application_number", "application_date", "application_language",
    "registration_number", "registration_date", "issue_date", "publication_date", "expiry_date",
    "renewal_date", "renewal_request_date", "event_date", "removal_date", "termination_date",
    "surrender_date", "restored_date", "priorities", "figurative_elements_description",
    "reproduction_content_type", "reproduction", "characters", "description", "disclaimer",
    "transliteration", "translation", "colors_claimed", "comments", "colors", "classifications",
    "vienna_classes", "owners", "assignees", "applicants", "representatives", "correspondents",
    "licensees", "designations", "histories", "events", "domain", "host", "url", "tags",
    "content_location", "screenshot_location", "navigation_id", "scrape", "id_date", "recorded_at",
]

# Columns the register's detail page never fills, with their types.
UNFILLED_SCALARS = {
    "status": "string", "effect": "string", "st13": "string", "application_language": "string",
    "renewal_date": "date", "renewal_request_date": "date", "event_date": "date",
    "removal_date": "date", "termination_date": "date", "surrender_date": "date",
    "restored_date": "date", "figurative_elements_description": "string",
    "description": "string", "comments": "string", "colors": "string",
}
UNFILLED_GROUPS = {
    "priorities": PRIORITY_ARRAY, "vienna_classes": "array<string>", "assignees": PARTY_ARRAY,
    "licensees": PARTY_ARRAY, "designations": DESIGNATION_ARRAY,
}

# Mark-nature texts mapped to the feature enumeration: exact matches first, then substrings.
FEATURE_EXACT = (("Word & Figurative", "Combined"), ("Stylized Word Mark", "Stylized Characters"))
FEATURE_CONTAINS = ("Word", "Figurative", "Combined")

COUNTRY_CODE = r"\(([A-Z]{2})\)"
_FIRST_CODE = r"(?s)\A(.*?)\([A-Z]{2}\)"


def mark_id(captured_at: Column, navigation_id: Column, attempt: Column, position: Column) -> Column:
    """Id of the mark a detail capture yields: capture time plus a hash of the capture key."""
    key = F.concat(
        navigation_id, F.lit("_"), attempt.cast("string"), F.lit("_"), F.coalesce(position.cast("string"), F.lit(""))
    )
    return mint_id(captured_at, key)


def cell(row: Column, n: int) -> Column:
    """Cell ``n`` (from 1) of a grid row; NULL when the row is shorter."""
    return F.try_element_at(row, F.lit(n))


def stripped_rows(grid: str) -> Column:
    """The rows of a grid with each cell stripped, once for all that read it; no rows for NULL."""
    return F.transform(F.coalesce(F.col(grid), F.array().cast("array<array<string>>")), lambda r: F.transform(r, strip_text))


def filled_cell(row: Column, n: int) -> Column:
    """Cell ``n`` of a stripped row; NULL when it is empty or missing."""
    text = cell(row, n)
    return F.when(text != "", text)


def split_country(address: Column) -> tuple[Column, Column]:
    """(address, country): the first ``(CC)`` code is taken out, the rest cleaned."""
    country = F.nullif(F.regexp_extract(F.coalesce(address, F.lit("")), COUNTRY_CODE, 1), F.lit(""))
    rest = clean(F.regexp_replace(address, _FIRST_CODE, "$1"))
    return rest, country


def _party(name: Column, identifier: Column, address: Column) -> Column:
    addr, country = split_country(address)
    return F.struct(
        clean(name).alias("name"), identifier.alias("identifier"), addr.alias("address"), country.alias("country")
    )


def parties(grid: str, with_identifier: bool = False) -> Column:
    """Applicants, agents or owners: name cell 1, identifier cell 2 (agents), address cell 3."""
    return F.transform(
        F.coalesce(F.col(grid), F.array()),
        lambda r: _party(
            cell(r, 1),
            clean(cell(r, 2)) if with_identifier else F.lit(None).cast("string"),
            cell(r, 3),
        ),
    ).cast(PARTY_ARRAY)


def correspondents(grid: str = "correspondents") -> Column:
    """Name cell 1; cells 2-5 joined by newlines untrimmed, then cleaned; free-text country cell 6."""

    def one(r: Column) -> Column:
        lines = F.array(*[F.coalesce(cell(r, i), F.lit("")) for i in (2, 3, 4, 5)])
        return F.struct(
            clean(cell(r, 1)).alias("name"),
            F.lit(None).cast("string").alias("identifier"),
            clean(F.array_join(lines, "\n")).alias("address"),
            clean(cell(r, 6)).alias("country"),
        )

    return F.transform(F.coalesce(F.col(grid), F.array()), one).cast(PARTY_ARRAY)


def classifications(grid: str = "classifications") -> Column:
    """Nice class (text) and goods, in page order."""
    return F.transform(
        F.coalesce(F.col(grid), F.array()),
        lambda r: F.struct(
            clean(cell(r, 1)).alias("nice_class"),
            F.lit(None).cast("string").alias("local_class"),
            clean(cell(r, 2)).alias("description"),
        ),
    ).cast(CLASS_ARRAY)


def histories(grid: str = "histories") -> Column:
    """Five-cell history rows: time, type, description, publication id and date."""
    return F.transform(
        stripped_rows(grid),
        lambda r: F.struct(
            filled_cell(r, 2).alias("type"),
            parse_stripped_timestamp(cell(r, 1)).alias("timestamp"),
            filled_cell(r, 3).alias("description"),
            filled_cell(r, 4).alias("publication_id"),
            utc_date(parse_stripped_timestamp(cell(r, 5))).alias("publication_date"),
        ),
    ).cast(HISTORY_ARRAY)


def feature(raw: Column) -> Column:
    """Feature enumeration from the cleaned mark-nature text; case-sensitive, first rule wins."""
    expr = None
    for text, value in FEATURE_EXACT:
        expr = F.when(raw == F.lit(text), value) if expr is None else expr.when(raw == F.lit(text), value)
    for word in FEATURE_CONTAINS:
        expr = expr.when(raw.contains(word), word)
    return expr


def events(status_raw: Column, application_type: Column, journal_number: Column) -> Column:
    """Exactly one event map, holding only the entries whose value is present."""
    m = F.create_map(
        F.lit("publication_status"), status_raw,
        F.lit("industrial_property_type"), application_type,
        F.lit("publication_identifier"), journal_number,
    )
    return F.array(F.map_filter(m, lambda k, v: v.isNotNull()))


def tags(df_cols: dict[str, Column]) -> Column:
    """The search a mark came from: office, strategy, key, value as stored, page (1 when
    missing) and the hit's position, as text."""
    return F.create_map(
        F.lit("officeCode"), df_cols["office_code"],
        F.lit("filterStrategy"), df_cols["filter_strategy"],
        F.lit("filterKey"), df_cols["filter_key"],
        F.lit("filterValue"), df_cols["filter_value"],
        F.lit("pageNumber"), F.coalesce(df_cols["page_number"], F.lit(1)).cast("string"),
        F.lit("position"), df_cols["position"].cast("string"),
    )


def image_choice() -> tuple[Column, Column]:
    """(image_name, image href) of the last document row whose name cell contains ``TM Image``."""
    docs = F.coalesce(F.col("documents"), F.array())
    links = F.coalesce(F.col("doc_links"), F.array())
    rows = F.transform(docs, lambda r, i: F.struct(cell(r, 2).alias("name"), F.try_element_at(links, i + 1).alias("href")))
    picked = F.try_element_at(F.filter(rows, lambda r: r["name"].contains("TM Image")), F.lit(-1))
    return clean(picked["name"]), picked["href"]


def resolve_href(href: Column, base: Column) -> Column:
    """Resolve a link against the page address (absolute, scheme-relative, rooted or relative)."""
    origin = F.regexp_extract(F.coalesce(base, F.lit("")), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(F.coalesce(base, F.lit("")), r"^([A-Za-z][A-Za-z0-9+.\-]*:)", 1)
    no_query = F.regexp_extract(F.coalesce(base, F.lit("")), r"^([^?#]*)", 1)
    directory = F.regexp_extract(F.coalesce(base, F.lit("")), r"^([^?#]*/)", 1)
    joined = (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, href))
        .when(href.startswith("/"), F.concat(origin, href))
        .when(href.startswith("?"), F.concat(no_query, href))
        .when(href == "", base)
        .otherwise(F.concat(directory, href))
    )
    return F.when(joined.rlike(r"/\.\.?(/|$|[?#])"), _without_dots(joined)).otherwise(joined)


def _without_dots(url: Column) -> Column:
    """``.`` and ``..`` steps of an address's path, taken."""
    parts = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)(.*)$"
    steps = F.split(F.regexp_extract(url, parts, 2), "/")
    taken = F.aggregate(
        F.slice(steps, F.lit(2), F.size(steps)),
        F.array().cast("array<string>"),
        lambda path, step: F.when(step == "..", F.slice(path, F.lit(1), F.greatest(F.size(path) - 1, F.lit(0))))
        .when(step == ".", path)
        .otherwise(F.array_append(path, step)),
    )
    ends_open = F.element_at(steps, -1).isin(".", "..") & (F.size(taken) > 0)
    path = F.concat(F.lit("/"), F.array_join(taken, "/"), F.when(ends_open, "/").otherwise(""))
    return F.concat(F.regexp_extract(url, parts, 1), path, F.regexp_extract(url, parts, 3))


# Appended to an image document's address to fetch the register's low-resolution JPEG.
IMAGE_FORMAT_SUFFIX = "&fmt=jpeg_lres"


def mark_columns(detail: DataFrame) -> DataFrame:
    """All page-derived mark columns for distinct detail captures.

    What several columns are made of is worked out once, before them.
    """
    image_name, image_href = image_choice()
    shared = {
        "status_raw": clean(F.col("raw_status")),
        "application_type": clean(F.col("raw_application_type")),
        "journal_number": clean(F.col("raw_journal_number")),
        "psa_reference_number": clean(F.col("raw_psa_reference")),
        "feature_raw": clean(F.col("raw_feature")),
        "name": clean(F.col("title")),
        "image": F.struct(image_name.alias("name"), image_href.alias("href")),
    }
    detail = detail.withColumns(shared)
    c = {k: F.col(k) for k in detail.columns}
    status_raw, application_type, journal_number, psa, feature_raw, name, image = (c[k] for k in shared)
    image_name, image_href = image["name"], image["href"]
    image_url = F.concat(resolve_href(image_href, c["url"]), F.lit(IMAGE_FORMAT_SUFFIX))
    scrape = F.to_json(
        F.struct(
            c["navigation_id"].alias("id"),
            c["office_code"].alias("office_code"),
            c["url"].alias("url"),
            c["title"].alias("webpage_title"),
            name.alias("name"),
            F.struct(
                application_type.alias("application_type"),
                journal_number.alias("journal_number"),
                psa.alias("psa_reference_number"),
            ).alias("fields_raw"),
            status_raw.alias("status_raw"),
            image_name.alias("image_raw"),
            feature_raw.alias("feature_raw"),
        ),
        {"ignoreNullFields": "false"},
    )
    return detail.select(
        *CAPTURE_KEY,
        "run_id",
        "captured_at",
        mark_id(c["captured_at"], c["navigation_id"], c["attempt"], c["position"]).alias("id"),
        c["office_code"],
        name.alias("name"),
        c["url"],
        url_host(c["url"]).alias("host"),
        clean(c["raw_application_number"]).alias("application_number"),
        clean(c["raw_registration_number"]).alias("registration_number"),
        clean(c["raw_colors_claimed"]).alias("colors_claimed"),
        clean(c["raw_disclaimer"]).alias("disclaimer"),
        clean(c["raw_characters"]).alias("characters"),
        clean(c["raw_transliteration"]).alias("transliteration"),
        clean(c["raw_translation"]).alias("translation"),
        status_raw.alias("status_raw"),
        application_type.alias("application_type"),
        journal_number.alias("journal_number"),
        psa.alias("psa_reference_number"),
        events(status_raw, application_type, journal_number).alias("events"),
        parse_date_text(c["raw_status_date"]).alias("status_date"),
        parse_date_text(c["raw_application_date"]).alias("application_date"),
        find_date_in_text(c["raw_publication_date"]).alias("publication_date"),
        parse_date_text(c["raw_registration_date"]).alias("registration_date"),
        parse_date_text(c["raw_issue_date"]).alias("issue_date"),
        parse_date_text(c["raw_expiry_date"]).alias("expiry_date"),
        parties("applicants").alias("applicants"),
        parties("representatives", with_identifier=True).alias("representatives"),
        correspondents().alias("correspondents"),
        parties("owners").alias("owners"),
        classifications().alias("classifications"),
        feature_raw.alias("feature_raw"),
        feature(feature_raw).alias("feature"),
        histories().alias("histories"),
        tags(c).alias("tags"),
        scrape.alias("scrape"),
        image_name.alias("image_name"),
        F.when(image_href.isNotNull(), image_url).alias("image_url"),
    )


# The page's fields that each mark column is made of. The title is always read.
_IMAGE = ("documents", "doc_links")
_EVENTS = ("raw_status", "raw_application_type", "raw_journal_number")
PAGE_FIELDS: dict[str, tuple[str, ...]] = {
    **dict.fromkeys((*CAPTURE_KEY, "run_id", "captured_at", "id", "office_code", "name", "url", "host", "tags"), ()),
    **{c: (c,) for c in ("applicants", "representatives", "correspondents", "owners", "classifications", "histories")},
    **{
        c: (f"raw_{c}",)
        for c in (
            "application_number", "registration_number", "colors_claimed", "disclaimer", "characters", "transliteration", "translation",
            "application_type", "journal_number", "status_date", "application_date", "publication_date", "registration_date",
            "issue_date", "expiry_date", "feature",
        )
    },
    "status_raw": ("raw_status",), "psa_reference_number": ("raw_psa_reference",), "feature_raw": ("raw_feature",), "events": _EVENTS,
    "scrape": (*_EVENTS, "raw_psa_reference", "raw_feature", *_IMAGE), "image_name": _IMAGE, "image_url": _IMAGE,
}


def page_fields(*columns: str) -> tuple[str, ...]:
    """The page fields that these columns, and the application number, are made of."""
    return tuple(dict.fromkeys(f for c in ("application_number", *columns) for f in PAGE_FIELDS[c]))


def page_marks(captures: DataFrame, *columns: str) -> DataFrame:
    """Page-derived columns of every distinct detail capture that has an application number.

    With ``columns``, only these, and of the pages only the fields that they are made of are read.
    """
    if not columns:
        return marks_of_details(detail_pages(captures))
    return marks_of_details(detail_pages(captures, page_fields(*columns))).select(*columns)


def marks_of_details(detail: DataFrame) -> DataFrame:
    """Page-derived mark columns of parsed detail pages that have an application number."""
    return mark_columns(detail).where(F.col("application_number").isNotNull())


def clock_literal(clock: dt.datetime | str | None) -> Column:
    """The run's clock parameter as a timestamp literal (UTC); the current time when absent."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, str):
        clock = dt.datetime.fromisoformat(clock.replace("Z", "+00:00"))
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast("timestamp")


def apply_defaults(df: DataFrame, clock: dt.datetime | str | None = None) -> DataFrame:
    """Stored defaults: ``collected_at`` from the id when absent, ``id_date``, ``recorded_at``,
    and the ``id_month`` partition column."""
    i = F.col("id")
    collected = F.coalesce(F.col("collected_at"), id_time(i)) if "collected_at" in df.columns else id_time(i)
    return df.withColumns(
        {
            "collected_at": collected,
            "id_date": id_day(i),
            "recorded_at": clock_literal(clock),
            "id_month": id_month(i),
        }
    )


def to_mark_table(df: DataFrame) -> DataFrame:
    """Fill never-extracted columns and order columns as the marks table stores them."""
    fills = {k: F.lit(None).cast(t) for k, t in UNFILLED_SCALARS.items() if k not in df.columns}
    fills.update({k: F.array().cast(t) for k, t in UNFILLED_GROUPS.items() if k not in df.columns})
    out = df.withColumns(fills) if fills else df
    return out.select(*MARK_COLUMNS, "id_month")


def rejects_of_details(d: DataFrame) -> DataFrame:
    """Parsed detail pages without a visible application number, with the reason."""
    return d.where(clean(F.col("raw_application_number")).isNull()).select(
        *CAPTURE_KEY,
        "run_id",
        "url",
        "captured_at",
        F.lit("missing application number").alias("reject_reason"),
    )


def add_mark_domains(marks: DataFrame, suffixes: DataFrame) -> DataFrame:
    return add_domain(marks, "host", suffixes, "domain")


def build_marks(
    captures: DataFrame,
    fetches: DataFrame,
    files: DataFrame,
    suffixes: DataFrame,
    clock: dt.datetime | str | None = None,
) -> DataFrame:
    """The marks table: one row per distinct detail capture with an application number.

    One page parse feeds every column; the image choice, the resolved image tries and the
    stored blob locations are left equi-joins; the stored defaults come last. ``id_month`` is
    the partition column.
    """
    return build_marks_of_details(detail_pages(captures), fetches, files, suffixes, clock)


def build_marks_of_details(
    detail: DataFrame,
    fetches: DataFrame,
    files: DataFrame,
    suffixes: DataFrame,
    clock: dt.datetime | str | None = None,
) -> DataFrame:
    """``build_marks`` over already parsed detail pages."""
    from trademill.operators.artifacts import attach_artifacts, scan_artifacts
    from trademill.operators.images import attach_images, resolve_image_fetches

    marks = marks_of_details(detail)
    marks = attach_images(marks, resolve_image_fetches(fetches))
    marks = attach_artifacts(marks, scan_artifacts(files))
    marks = add_mark_domains(marks, suffixes)
    marks = marks.withColumn("collected_at", F.lit(None).cast("timestamp"))
    return to_mark_table(apply_defaults(marks, clock))
