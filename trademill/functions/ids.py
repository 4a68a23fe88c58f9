"""Time-sortable ids, read and minted with native expressions.

An id is 26 characters: the first 10 are epoch milliseconds in Crockford base 32, so ids sort
by time and every table can be partitioned by the day or month its id encodes. Ids minted here
take the time from the data and the other 16 characters from a SHA-256 of a key, so reruns
and task retries mint the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trademill.functions.timeutil import utc_date, utc_format

# Crockford base-32 digits (no I, L, O, U) and the digits Spark's ``conv`` uses for base 32.
CROCKFORD = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"
CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def id_millis(id_col: Column) -> Column:
    """Epoch milliseconds encoded in the first 10 characters of an id."""
    head = F.translate(F.upper(F.substring(id_col, 1, 10)), CROCKFORD, CONV32)
    return F.conv(head, 32, 10).cast("bigint")


def id_time(id_col: Column) -> Column:
    """The instant an id encodes."""
    return F.timestamp_millis(id_millis(id_col))


def id_day(id_col: Column) -> Column:
    """The UTC date an id encodes."""
    return utc_date(id_time(id_col))


def id_folder(id_col: Column) -> Column:
    """The ``yyyyMMdd`` folder name of the UTC day an id encodes."""
    return utc_format(id_time(id_col), "yyyyMMdd")


def id_month(id_col: Column) -> Column:
    """``yyyyMM`` of the UTC day an id encodes, as an int partition value."""
    return utc_format(id_time(id_col), "yyyyMM").cast("int")


def encode_time(ms: Column) -> Column:
    """Ten Crockford base-32 characters for epoch milliseconds."""
    return F.translate(F.lpad(F.conv(ms.cast("string"), 10, 32), 10, "0"), CONV32, CROCKFORD)


def mint_id(ts: Column, key: Column) -> Column:
    """A time-sortable id: the time of ``ts`` then 16 upper-case hex digits of SHA-256(key)."""
    return F.concat(
        encode_time(F.unix_millis(ts)),
        F.upper(F.substring(F.sha2(key.cast("string"), 256), 1, 16)),
    )


def time_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``id_time``, ``id_day`` and ``id_folder`` recovered from an id column."""
    c = F.col(id_col)
    return df.withColumns({"id_time": id_time(c), "id_day": id_day(c), "id_folder": id_folder(c)})


# Reference SQL (DuckDB): time, day and folder of every navigation id, and the id minted from
# the first start event's time and seq.
TIME_IDS_SQL = f"""
WITH ids AS (
  SELECT id, arg_min(ts, seq) FILTER (WHERE kind = 'start') AS ts, min(seq) FILTER (WHERE kind = 'start') AS seq
  FROM navigation_events WHERE id IS NOT NULL GROUP BY id),
t AS (
  SELECT *, CAST(list_sum(list_transform(range(10), lambda i:
           (instr('{CROCKFORD}', upper(substr(id, i + 1, 1))) - 1) * CAST(pow(32, 9 - i) AS BIGINT))) AS BIGINT) AS ms,
         epoch_ms(ts) AS start_ms
  FROM ids)
SELECT id, make_timestamp(ms * 1000) AS id_time, CAST(make_timestamp(ms * 1000) AS DATE) AS id_day,
       strftime(make_timestamp(ms * 1000), '%Y%m%d') AS id_folder,
       CASE WHEN ts IS NOT NULL THEN
         array_to_string(list_transform(range(10), lambda i:
           substr('{CROCKFORD}', CAST((start_ms // CAST(pow(32, 9 - i) AS BIGINT)) % 32 AS INTEGER) + 1, 1)), '')
         || upper(substr(sha256(CAST(seq AS VARCHAR)), 1, 16))
       END AS minted
FROM t
"""
