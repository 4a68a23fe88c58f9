"""Date parsing and formatting as native column expressions.

Two parsers exist because the register's pages use two conventions:

* ``parse_date_text`` reads a whole field by a list of accepted formats (ISO, ``d MMM yyyy``,
  day-first ``d/M/yyyy``), each optionally followed by a time. Blank or ``N/A`` is NULL and an
  impossible date such as 31 February is NULL, never an error.
* ``find_date_in_text`` searches free text such as ``Journal of 05/03/2025`` by three ordered
  patterns and rolls out-of-range parts over, so 31/02/2024 is 2 March 2024.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trademill.functions.text import WHITE, clean
from trademill.functions.timeutil import parse_as_utc, utc_date, utc_format

# Accepted whole-field date formats, tried in order.
DEFAULT_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "d MMM yyyy", "d/M/yyyy")
# Optional time after a date: nothing, ``H:mm`` or ``H:mm:ss`` (an optional pattern section).
TIME_SUFFIX = "[ H:mm[:ss]]"

# English month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _cleaned_date_text(text: Column) -> Column:
    t = clean(text)
    return F.when(F.upper(t) == F.lit("N/A"), F.lit(None).cast("string")).otherwise(t)


def _parse_if_alike(t: Column, fmt: str) -> Column:
    """Text read by a date format, if its first separator is the format's. Without this test a text in
    another format is found out by an exception, which costs far more than reading a date."""
    parsed = parse_as_utc(t, fmt + TIME_SUFFIX)
    separator = re.match(r"[A-Za-z]+([-/. ])", fmt)
    return F.when(t.rlike(rf"^[+-]?[0-9A-Za-z]+[{separator[1]}]"), parsed) if separator else parsed


def parse_timestamp_text(text: Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """A UTC instant from a whole field (date with optional ``H:mm`` or ``H:mm:ss``), read as
    UTC whatever the session time zone; NULL when blank, N/A or unreadable."""
    return parse_stripped_timestamp(_cleaned_date_text(text), formats)


def parse_stripped_timestamp(text: Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """``parse_timestamp_text`` of a text without white space around it, which is then not stripped for each format."""
    return F.coalesce(*[_parse_if_alike(text, fmt) for fmt in formats])


def parse_date_text(text: Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """A date from a whole field, by the accepted formats; NULL when blank, N/A or unreadable."""
    return utc_date(parse_timestamp_text(text, formats))


def clean_dates(df: DataFrame, cols: Iterable[str], formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Replace raw date-text columns by parsed dates."""
    return df.withColumns({c: parse_date_text(F.col(c), formats) for c in cols})


def rolled_date(y: Column, m: Column, d: Column) -> Column:
    """January 1 of year ``y`` plus ``m - 1`` months plus ``d - 1`` days (parts may overflow)."""
    return F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)


_DMY = r"(\d{1,2})/(\d{1,2})/(\d{4})"
_DMONY = rf"(\d{{1,2}}){WHITE}([A-Za-z]{{3}}){WHITE}(\d{{4}})"
_YMD = r"(\d{4})-(\d{2})-(\d{2})"


def find_date_in_text(text: Column) -> Column:
    """The first of three patterns that matches anywhere in the text decides the date.

    D/M/YYYY, then D Mon YYYY (an unknown month name gives NULL), then YYYY-MM-DD.
    Out-of-range parts roll over. No match gives NULL.
    """
    t = F.coalesce(_cleaned_date_text(text), F.lit(""))

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).cast("int")

    month_names = F.array(*[F.lit(m) for m in MONTHS])
    mon_idx = F.array_position(month_names, F.lower(F.regexp_extract(t, _DMONY, 2))).cast("int")
    dmy = rolled_date(part(_DMY, 3), part(_DMY, 2), part(_DMY, 1))
    dmony = F.when(mon_idx > 0, rolled_date(part(_DMONY, 3), mon_idx, part(_DMONY, 1)))
    ymd = rolled_date(part(_YMD, 1), part(_YMD, 2), part(_YMD, 3))
    return (
        F.when(t.rlike(_DMY), dmy)
        .when(t.rlike(_DMONY), dmony)
        .when(t.rlike(_YMD), ymd)
    )


def extract_dates(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Add (or replace) a date found inside the free text of ``col``."""
    return df.withColumn(out or col, find_date_in_text(F.col(col)))


def format_iso_date(d: Column) -> Column:
    """``yyyy-MM-dd``; NULL passes through."""
    return F.date_format(d, "yyyy-MM-dd")


def format_dmy(d: Column) -> Column:
    """``dd/MM/yyyy``, the register's form style; NULL passes through."""
    return F.date_format(d, "dd/MM/yyyy")


def format_iso_timestamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; NULL passes through."""
    return utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def format_dates(df: DataFrame, cols: Iterable[str], style: str = "iso_date") -> DataFrame:
    """Format date or timestamp columns as ``iso_date``, ``iso_timestamp`` or ``dmy`` text."""
    fmt = {"iso_date": format_iso_date, "iso_timestamp": format_iso_timestamp, "dmy": format_dmy}[style]
    return df.withColumns({c: fmt(F.col(c)) for c in cols})
