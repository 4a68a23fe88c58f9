"""UTC helpers that give the same answer whatever the session time zone is.

A Spark ``TIMESTAMP`` is an instant, but ``to_date`` and ``date_format`` render it in the
session zone. These helpers convert to and from UTC wall-clock time explicitly, so every job
stores UTC days and texts even on a cluster configured for another zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_MICROS_PER_DAY = 86_400_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``.

    Computed from epoch microseconds, so it is exact in every session time zone, including
    the repeated hour when daylight saving ends.
    """
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    seconds = ((micros - days * F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch_ntz() + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC text with a datetime pattern."""
    return F.date_format(utc_wallclock(ts), pattern)


def iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, NULL passing through."""
    return utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_midnight(d: Column) -> Column:
    """A date as the ISO text of its UTC midnight, ``yyyy-MM-ddT00:00:00.000Z``."""
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T00:00:00.000Z"))


def parse_as_utc(text: Column, pattern: str) -> Column:
    """Read zone-less text as UTC: the text gets an explicit ``+0000`` offset, so no session
    time zone (or daylight-saving gap or overlap) is involved. NULL when it does not fit."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_utc_timestamp(text: Column) -> Column:
    """Read timestamp text as UTC: ISO with optional fraction and ``Z`` or offset, or
    ``yyyy-MM-dd HH:mm:ss``. Unreadable text gives NULL, never an error."""
    t = F.trim(text)
    # Texts with an explicit zone or offset carry their own instant.
    zoned = F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )
    local = F.coalesce(
        parse_as_utc(t, "yyyy-MM-dd'T'HH:mm:ss.SSS"),
        parse_as_utc(t, "yyyy-MM-dd'T'HH:mm:ss"),
        parse_as_utc(t, "yyyy-MM-dd HH:mm:ss.SSS"),
        parse_as_utc(t, "yyyy-MM-dd HH:mm:ss"),
        parse_as_utc(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
    )
    return F.coalesce(zoned, local)


def split_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each timestamp column by its whole UTC second and add ``{col}_ms`` (0 to 999),
    the form the stored tables keep times in."""
    out = df
    for c in cols:
        out = out.withColumns(
            {
                f"{c}_ms": F.pmod(F.unix_millis(F.col(c)), F.lit(1000)).cast("int"),
                c: F.timestamp_seconds(F.floor(F.unix_micros(F.col(c)) / F.lit(1_000_000))),
            }
        )
    return out
