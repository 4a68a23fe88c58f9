"""Jobs that write: tables, rejects, JSON copies and blobs.

Each ``run_*`` function computes what the matching job in ``trademill.plans.jobs`` returns and
stores it. Tables live under one root folder (``marks``, ``navigations``, ``coverages``;
``marks_rejects`` for detail pages without a number and ``*_import_rejects`` for JSON records
that could not be loaded). Appends skip keys already stored (rows, JSON records, manifest rows).
The register's own tables are in ``trademill.plans.stored_register``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trademill.operators import marks as mk
from trademill.operators import navigations as nav
from trademill.operators.archive import archived_details, rebuilt_marks, rejected_pages
from trademill.operators.artifacts import archive_artifacts, failure_exports, write_files
from trademill.operators.pages import CAPTURE_KEY, detail_pages
from trademill.sources import sinks, wire
from trademill.sources.tables import materialize, next_version, path_exists, read_table


def _append_new(df: DataFrame, dest: str, key: list[str]) -> None:
    """Append rows whose key (NULLs equal) ``dest`` does not hold yet."""
    spark = df.sparkSession
    if path_exists(spark, dest):
        held = spark.read.parquet(dest).select(*key).dropDuplicates(key)
        df = df.join(held, [df[k].eqNullSafe(held[k]) for k in key], "left_anti")
    sinks.write_rejects(df, dest)


def run_parse_pages(spark: SparkSession, folder: str, dest: str) -> None:
    """Parse every capture in ``folder`` once and append the new ones to a parsed-pages table.

    The table (partitioned by capture month, no HTML) feeds ``pages.details_of`` and
    ``pages.results_of``, so reports need not parse the pages again. Captures already in the
    table are skipped.
    """
    from trademill.functions.timeutil import utc_format
    from trademill.operators.pages import parsed_captures

    parsed = parsed_captures(read_table(spark, folder, "captures"))
    parsed = parsed.withColumn("captured_month", utc_format(F.col("captured_at"), "yyyyMM").cast("int"))
    if path_exists(spark, dest):
        held = spark.read.parquet(dest).select(*CAPTURE_KEY)
        parsed = parsed.join(held, [parsed[k].eqNullSafe(held[k]) for k in CAPTURE_KEY], "left_anti")
    parsed.write.mode("append").partitionBy("captured_month").parquet(dest)


def run_build_marks(spark: SparkSession, folder: str, root: str, json_folder: str | None = None, clock=None) -> None:
    """Build marks from the captures in ``folder``; store the table, its rejects and JSON copy.

    The parsed detail pages and the built marks are each materialized once, because three
    writes read them.
    """
    detail = materialize(detail_pages(read_table(spark, folder, "captures")))
    marks = materialize(
        mk.build_marks_of_details(
            detail,
            read_table(spark, folder, "image_fetches"),
            read_table(spark, folder, "artifact_files"),
            read_table(spark, folder, "domain_suffixes"),
            clock,
        )
    )
    sinks.write_marks(marks, os.path.join(root, "marks"))
    _append_new(mk.rejects_of_details(detail), os.path.join(root, "marks_rejects"), CAPTURE_KEY)
    wire.write_records(wire.export_marks_json(marks, json_folder), json_folder)


def run_build_navigations(spark: SparkSession, folder: str, root: str, json_folder: str | None = None, clock=None) -> None:
    """Fold the event log in ``folder`` into the navigations table and its JSON copy."""
    navs = materialize(
        nav.build_navigations(read_table(spark, folder, "navigation_events"), read_table(spark, folder, "domain_suffixes"), clock)
    )
    sinks.write_navigations(navs, os.path.join(root, "navigations"))
    wire.write_records(wire.export_navigations_json(navs, json_folder), json_folder)


def run_build_coverages(spark: SparkSession, folder: str, root: str, json_folder: str | None = None, clock=None) -> None:
    """Store the register's coverage rows (one per office and date column) and their JSON copy."""
    from trademill.plans import jobs

    rows = materialize(jobs.build_coverages(spark, folder, clock).withColumns(_coverage_defaults(clock)))
    sinks.write_coverages(rows, os.path.join(root, "coverages"))
    wire.write_records(wire.export_coverages_json(rows, json_folder), json_folder)


def _coverage_defaults(clock) -> dict:
    from trademill.functions.ids import id_day, id_month

    return {
        "id_date": id_day(F.col("id")),
        "recorded_at": mk.clock_literal(clock),
        "id_month": id_month(F.col("id")),
    }


def run_import(spark: SparkSession, folder: str, root: str, clock=None) -> None:
    """Load the Mark, Navigation and Coverage JSON records in ``folder`` into their tables,
    writing each kind's rejected records, with path and reason, to ``{table}_import_rejects``."""
    records = read_table(spark, folder, "wire_records")
    for table, loader, writer in (
        ("marks", wire.import_marks, sinks.write_marks),
        ("navigations", wire.import_navigations, sinks.write_navigations),
        ("coverages", wire.import_coverages, sinks.write_coverages),
    ):
        loaded = materialize(loader(records, clock))
        good = loaded.where(F.col("reject_reason").isNull()).drop("path", "reject_reason")
        writer(good, os.path.join(root, table))
        bad = loaded.where(F.col("reject_reason").isNotNull()).select("path", "reject_reason")
        _append_new(bad, os.path.join(root, f"{table}_import_rejects"), ["path"])


def run_archive_artifacts(
    spark: SparkSession, folder: str, blob_root: str, manifest: str, env: str = "development"
) -> None:
    """Store each navigation's page and screenshot under ``blob_root``, and append a manifest row for
    each blob written. The row of a blob's latest attempt without an error tells what is stored."""
    held = spark.read.parquet(manifest) if path_exists(spark, manifest) else None
    rows = archive_artifacts(read_table(spark, folder, "captures"), blob_root, env, held)
    rows.write.mode("append").parquet(manifest)


def run_export_failures(spark: SparkSession, folder: str, out: str) -> None:
    """Write the page and screenshot of each request's last failed attempt into ``out``."""
    attempts = nav.attempt_fields(nav.fold_attempts(read_table(spark, folder, "navigation_events"))).where("has_end")
    files = read_table(spark, folder, "artifact_files")
    exports = failure_exports(
        attempts.select("id", "attempt", "request_id", "outcome", "content_location", "screenshot_location"), files
    )
    write_files(exports.join(files.select("path", "content"), "path"), out).write.format("noop").mode("overwrite").save()


def run_reparse_archive(spark: SparkSession, folder: str, root: str) -> None:
    """Parse the archived pages again and write the rebuilt marks, and the detail pages without an
    application number, as the newest versions of ``archived_marks`` and ``archived_rejects``."""
    details = materialize(archived_details(read_table(spark, folder, "artifact_files")))
    rebuilt_marks(details).write.parquet(next_version(spark, os.path.join(root, "archived_marks")))
    rejected_pages(details).write.parquet(next_version(spark, os.path.join(root, "archived_rejects")))
