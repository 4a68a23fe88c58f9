"""The register kept as stored tables: merged observations, their history and standing reports.

A delivery is a batch of marks. Each table takes deliveries in any order and any number of times:

* ``merge_register`` adds a delivery to the register, ``compact_register`` writes its current
  state to a new folder;
* ``add_history`` corrects the periods over which an application's status, registration number
  and expiry date held;
* ``add_marks`` stores each mark once, and ``refresh_reports`` counts the stored marks.

Nothing stored is rewritten or removed. A correction is written beside the older rows, and the
``read_*`` functions return what holds now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trademill.functions.ids import id_month
from trademill.operators import register as reg
from trademill.sources import sinks
from trademill.sources.tables import materialize, next_version, path_exists, read_newest

REGISTER_COLUMNS = ["office_code", "application_number", "id", "collected_at", "name"]
REGISTER_SCHEMA = (
    "office_code string, application_number string, id string, collected_at timestamp, name string, path string, "
    "observations bigint, kind string, id_month int"
)


def one_per_id(records: DataFrame) -> DataFrame:
    """Of several records with one id, the one with the greatest ``path``."""
    rest = [c for c in records.columns if c != "id"]
    return records.groupBy("id").agg(F.max_by(F.struct(*rest), "path").alias("r")).select("id", "r.*")


def _months(rows: DataFrame) -> list[int]:
    """The id months of ``rows``: one value a month, so a short list for any input."""
    return [r[0] for r in rows.select("id_month").distinct().collect()]


# --- current state -------------------------------------------------------------------------


def _register_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.schema(REGISTER_SCHEMA).parquet(path).where(F.col("kind") == kind)


def merge_register(spark: SparkSession, observations: DataFrame, path: str) -> None:
    """Merge mark observations into the register stored at ``path``.

    ``observations`` may name the record that each was loaded from in a column ``path``. Of several
    records with one id, the one with the greatest path holds, in whatever order they are delivered; they
    are taken to describe the same application.

    Only what is new is added, as two kinds of rows in one write: ``seen`` holds the ids and their
    record paths, ``state`` each key's latest new observation and the number of new ids. A merge reads
    the ids of its own months, and writes in proportion to the delivery.
    """
    record = F.coalesce("path", F.lit("")) if "path" in observations.columns else F.lit("")
    rows = one_per_id(observations.select(*REGISTER_COLUMNS, record.alias("path")))
    rows = rows.withColumns({"id_month": id_month(F.col("id")), "observations": F.lit(1).cast("bigint")})
    if path_exists(spark, path):
        rows = materialize(rows)
        seen = _register_rows(spark, path, "seen").where(F.col("id_month").isin(_months(rows)))
        seen = seen.groupBy("id").agg(F.max("path").alias("held"))
        rows = rows.join(seen, "id", "left").where("held IS NULL OR path > held")
        rows = rows.withColumn("observations", F.when(F.col("held").isNull(), 1).otherwise(0).cast("bigint")).drop("held")
    # Both kinds of rows are written from it: compute it once.
    rows = materialize(rows)
    _write_register(_latest(rows), rows.select("id", "path"), path, "append")


def _latest(rows: DataFrame) -> DataFrame:
    """Each key's latest observation, with the observations of all its rows; marks without an
    application number are all kept."""
    lone = F.when(F.col("application_number").isNull(), F.col("id"))
    latest = rows.groupBy(*reg.REGISTER_KEY, lone.alias("__lone")).agg(
        F.max_by(F.struct("id", "collected_at", "name", "path"), F.struct("collected_at", "id", "path")).alias("m"),
        F.sum("observations").alias("observations"),
    )
    return latest.select(*reg.REGISTER_KEY, "m.*", "observations")


def _write_register(state: DataFrame, ids: DataFrame, path: str, mode: str) -> None:
    rows = state.withColumn("kind", F.lit("state")).unionByName(
        ids.withColumn("kind", F.lit("seen")), allowMissingColumns=True
    )
    rows = rows.withColumn("id_month", id_month(F.col("id")))
    rows.hint("rebalance", "kind", "id_month").write.mode(mode).partitionBy("kind", "id_month").parquet(path)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The latest observation and the number of observations of each key; marks without an
    application number are all kept."""
    return _latest(_register_rows(spark, path, "state")).drop("path")


def compact_register(spark: SparkSession, path: str, dest: str) -> None:
    """Write the current state of the register at ``path`` to the new folder ``dest``.

    Superseded observations are left out; only their ids go along, so that ``dest`` takes later
    merges, and repeated ones, as ``path`` would.
    """
    seen = _register_rows(spark, path, "seen").groupBy("id").agg(F.max("path").alias("path"))
    _write_register(_latest(_register_rows(spark, path, "state")), seen, dest, "error")


# --- history -------------------------------------------------------------------------------

HISTORY_INPUT = [*reg.REGISTER_KEY, "id", "path", "collected_at", *reg.HISTORY_VALUES]


def _with_key(rows: DataFrame) -> DataFrame:
    """Add ``key``: office and number as one text that is never NULL, to join on."""
    return rows.withColumn("key", F.to_json(F.struct(*reg.REGISTER_KEY)))


def add_history(spark: SparkSession, observations: DataFrame, root: str) -> None:
    """Add observations (columns ``HISTORY_INPUT``) to the history under ``root``.

    The periods of the applications that the delivery touches are worked out anew from all their
    observations and written as a new version. The observations are stored last: a run that
    fails before that is repeated in full.
    """
    store, periods = f"{root}/observations", f"{root}/periods"
    rows = _with_key(observations.select(*HISTORY_INPUT).where(F.col("application_number").isNotNull()))
    rows = rows.withColumn("path", F.coalesce("path", F.lit(""))).dropDuplicates(["id", "path"])
    every = rows = materialize(rows)
    if path_exists(spark, store):
        held = spark.read.schema(rows.schema).parquet(store)
        rows = materialize(rows.join(held.select("id", "path"), ["id", "path"], "left_anti"))
        every = held.join(rows.select("key").distinct(), "key", "left_semi").unionByName(rows)
    reg.register_history(every).write.parquet(next_version(spark, periods))
    rows.write.mode("append").parquet(store)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods of every application, each from its newest version."""
    rows = spark.read.parquet(f"{root}/periods")
    newest = F.max("version").over(Window.partitionBy(*reg.REGISTER_KEY))
    return rows.withColumn("newest", newest).where("version = newest").drop("version", "newest")


# --- stored marks and their reports --------------------------------------------------------


# Columns of the stored marks that the reports read.
REPORT_SCHEMA = (
    "office_code string, application_number string, id string, path string, collected_at timestamp, "
    "application_date date, feature string, classifications array<struct<nice_class:string>>, "
    "events array<map<string,string>>, applicants array<struct<country:string>>"
)


def add_marks(marks: DataFrame, dest: str) -> None:
    """Store the marks that ``dest`` does not hold yet. ``path`` names the record that a mark was
    loaded from (NULL for pages); a later record of a stored id is kept beside the first."""
    marks = marks.withColumn("path", F.coalesce("path", F.lit("")))
    sinks.append_table(
        marks, dest, ("id", "path"), sinks.MARK_SORT, sinks.MARK_REQUIRED, "marks", sinks.MARK_DEFAULTS
    )


def refresh_reports(spark: SparkSession, marks: str, dest: str) -> None:
    """Count the register of the stored ``marks`` and write the reports as the newest in ``dest``."""
    rows = spark.read.schema(REPORT_SCHEMA).parquet(marks).drop("id_month")
    register = reg.current_register(one_per_id(rows))
    reg.standing_reports(register).write.parquet(next_version(spark, dest))


def read_reports(spark: SparkSession, dest: str) -> DataFrame:
    return read_newest(spark, dest)


# --- distinct applicants -------------------------------------------------------------------

#: Sketches of 2**14 cells: counts are right to about 0.8 percent, small ones exactly.
SKETCH_BITS = 14


def add_applicants(marks: DataFrame, dest: str) -> None:
    """Add a delivery to the applicants counted at ``dest``, without reading earlier ones.

    A sketch for each class and month of filing is stored beside those of other deliveries. Sketches merge, and
    names that were in one before change nothing, so a delivery may be split or repeated.
    """
    names = F.when(F.size("applicants") > 0, F.transform("applicants", lambda a: a["name"])).otherwise(F.array(F.lit(None).cast("string")))
    filed = marks.where("application_date IS NOT NULL").select(
        F.date_format("application_date", "yyyy-MM").alias("month"), names.alias("names"), F.explode("classifications.nice_class").alias("nice_class")
    )
    filed = filed.where("nice_class IS NOT NULL").select("nice_class", "month", F.explode("names").alias("name"))
    sketches = filed.groupBy("nice_class", "month").agg(F.hll_sketch_agg("name", SKETCH_BITS).alias("names"))
    sketches.write.mode("append").parquet(dest)


def read_applicants(spark: SparkSession, dest: str) -> DataFrame:
    """How many different applicants filed in each class, by month and by year."""
    rows = spark.read.schema("nice_class string, month string, names binary").parquet(dest)
    periods = F.explode(F.array("month", F.substring("month", 1, 4))).alias("period")
    merged = rows.select("nice_class", periods, "names").groupBy("nice_class", "period").agg(F.hll_union_agg("names").alias("names"))
    return merged.select("nice_class", "period", F.hll_sketch_estimate("names").alias("applicants"))
