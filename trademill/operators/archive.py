"""Using the archive: reading its folders, comparing it with the navigation log, and reading marks from its pages again."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trademill.operators.artifacts import ARTIFACT_PATH, artifact_location, open_folder, scan_artifacts
from trademill.operators.marks import marks_of_details, rejects_of_details
from trademill.operators.pages import detail_pages
from trademill.sources.tables import subfolders

ARCHIVED_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def _day_folders(spark: SparkSession, root: str) -> list[str]:
    """The ``{env}/{yyyyMMdd}`` folders at any depth below ``root``; what lies in them is not listed."""
    days, open_ = [], [root]
    while open_:
        for folder in subfolders(spark, open_.pop()):
            (days if re.search(r"/\d{8}$", folder) else open_).append(folder)
    return days


def _empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of the empty files below each folder."""
    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            filesystem, base = open_folder(folder)
            found = filesystem.get_file_info(FileSelector(base, recursive=True))
            paths = [folder + f.path[len(base):] for f in found if f.is_file and f.size == 0]
            times = [f.mtime for f in found if f.is_file and f.size == 0]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(times, pa.timestamp("us", "UTC"))], ["path", "modificationTime"])


def read_archive(
    spark: SparkSession, root: str, env: str | None = None, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The archived pages and screenshots in the folder tree ``root``, as a file table with their ``content``.

    Only the folders of the environment ``env`` and of the days from ``first`` to ``last`` are opened; each
    of the three may be left out. Asking for days without a folder gives no rows.
    """
    wanted = []
    for folder in _day_folders(spark, root):
        folder_env, day = folder.rsplit("/", 2)[1:]
        after = first is None or day >= f"{first:%Y%m%d}"
        before = last is None or day <= f"{last:%Y%m%d}"
        if after and before and env in (None, folder_env):
            wanted.append(folder)
    if not wanted:
        return spark.createDataFrame([], ARCHIVED_FILE)
    filled = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(wanted)
    # Spark's file sources leave out empty files, so those are listed, by the executors.
    folders = spark.createDataFrame([(f,) for f in wanted], "folder string")
    empty = folders.mapInArrow(_empty_files, "path string, modificationTime timestamp")
    return filled.unionByName(empty.select("*", F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content")))


def archived_files(files: DataFrame) -> DataFrame:
    """Each archived page and screenshot with the size and SHA-256 of its content."""
    found = scan_artifacts(files, keep=("content",))
    return found.select(
        "path", "env", "day", "owner_id", "kind", F.length("content").cast("bigint").alias("bytes"), F.sha2("content", 256).alias("sha256")
    )


def reconcile_archive(events: DataFrame, files: DataFrame) -> DataFrame:
    """Per logged or archived location: stored, missing (only logged) or orphan (only archived).

    Both sides go through one aggregation by location, with the attempts that log it and the
    file's length.
    """
    logged = (
        events.where(F.col("kind") == "end")
        .select(F.struct("id", "attempt").alias("by"), F.explode(F.array("content_location", "screenshot_location")).alias("location"))
        .where(F.col("location") != "")
    )
    found = scan_artifacts(files).select(
        artifact_location(F.col("env"), F.date_format("day", "yyyyMMdd"), F.col("owner_id"), F.col("kind")).alias("location"),
        "bytes",
        F.lit(True).alias("archived"),
    )
    both = logged.unionByName(found, allowMissingColumns=True).groupBy("location").agg(
        F.count_distinct("by").alias("attempts"), F.max("bytes").alias("bytes"), F.max("archived").alias("archived")
    )
    state = F.when(F.col("archived").isNull(), "missing").when(F.col("attempts") == 0, "orphan").otherwise("stored")
    return both.select("location", state.alias("state"), "attempts", "bytes")


# Tests compare reconcile_archive with it.
RECONCILE_ARCHIVE_SQL = r"""
WITH logged AS (
    SELECT DISTINCT id, attempt, unnest([content_location, screenshot_location]) AS location
    FROM navigation_events WHERE kind = 'end'
), counted AS (
    SELECT location, count(*) AS attempts FROM logged WHERE location <> '' GROUP BY location
), archived AS (
    SELECT regexp_extract(path, '[^/]+/\d{8}/[^/]+/[^/]+$') AS location, max(length) AS bytes
    FROM artifact_files
    WHERE regexp_matches(path, '(^|/)[^/]+/\d{8}/[0-9A-HJKMNP-TV-Z]{26}/[0-9A-HJKMNP-TV-Z]{26}_(content\.html|screenshot\.png)$')
      AND try_strptime(regexp_extract(path, '/(\d{8})/[^/]+/[^/]+$', 1), '%Y%m%d') IS NOT NULL
      AND regexp_extract(path, '([^/]+)/[^/]+$', 1) = regexp_extract(path, '/([^/_]+)_[^/]+$', 1)
    GROUP BY 1
)
SELECT location,
       CASE WHEN archived.location IS NULL THEN 'missing' WHEN counted.location IS NULL THEN 'orphan' ELSE 'stored' END AS state,
       coalesce(attempts, 0) AS attempts, bytes
FROM counted FULL JOIN archived USING (location)
"""

# Capture columns that an archived page has no value for.
_UNKNOWN = {
    "run_id": "string", "captured_at": "timestamp", "attempt": "smallint", "position": "int", "office_code": "string",
    "filter_key": "string", "filter_strategy": "string", "filter_value": "string", "page_number": "int", "url": "string",
}


def archived_details(files: DataFrame) -> DataFrame:
    """Archived detail pages, parsed as captures are, with the file's path as ``navigation_id``.

    Bytes that are not UTF-8 are read as U+FFFD.
    """
    pages = scan_artifacts(files, keep=("content",)).where(F.col("kind") == "content")
    return detail_pages(
        pages.select(
            F.col("path").alias("navigation_id"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
            *(F.lit(None).cast(t).alias(c) for c, t in _UNKNOWN.items()),
        )
    )


def rebuilt_marks(details: DataFrame) -> DataFrame:
    """The fields of each archived detail page that shows an application number."""
    path = F.col("navigation_id")
    return marks_of_details(details).select(
        path.alias("path"),
        F.regexp_extract(path, ARTIFACT_PATH, 1).alias("env"),
        F.regexp_extract(path, ARTIFACT_PATH, 3).alias("owner_id"),
        "name", "application_number", "registration_number", "characters", "feature", "status_raw", "application_date",
        "publication_date", "registration_date", "expiry_date", "applicants", "representatives", "classifications",
    )


def rejected_pages(details: DataFrame) -> DataFrame:
    """Archived detail pages without an application number, with the reason."""
    return rejects_of_details(details).select(F.col("navigation_id").alias("path"), "reject_reason")
