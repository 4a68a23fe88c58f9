"""Alarms for attempts that exceed their time limit, raised while the crawl runs.

Time is the greatest event time read so far. An attempt without an end event is stalled once that is more
than the limit after its start. An end event that is read later withdraws the alarm if it lies within the
limit, and otherwise settles it with its outcome.

Three tables under the output folder hold what a batch needs of earlier ones: ``events`` (starts and ends, by the
day of the attempt's id), ``starts`` (by the day of the start, to find the attempts that are due) and ``clock``.
``alarms`` takes a row whenever an alarm is raised, settled or withdrawn. A batch that is replayed after a
failure writes the same rows again, which count once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trademill.functions.ids import id_folder
from trademill.functions.timeutil import utc_date
from trademill.sources.tables import path_exists
from trademill.streaming.streams import DEFAULT_ATTEMPT_TIMEOUT_SECONDS

ATTEMPT = ["id", "attempt"]
EVENTS = "id string, attempt smallint, seq bigint, kind string, ts timestamp, outcome string, id_day string"
STARTS = "id string, attempt smallint, ts timestamp, day date"
CLOCK = "newest bigint, version bigint"
ALARMS = (
    "id string, attempt smallint, started_at timestamp, stalled_at timestamp, outcome string, stalled boolean, "
    "version bigint, id_day string"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest(alarms: DataFrame) -> DataFrame:
    state = F.struct("started_at", "stalled_at", "outcome", "stalled")
    return alarms.groupBy(*ATTEMPT).agg(F.max_by(state, "version").alias("held"))


def _due_starts(spark: SparkSession, out: str, before: int | None, newest: int, limit: dt.timedelta) -> DataFrame:
    """Attempts whose limit passed since time stood at ``before`` (microseconds; None before the first batch)."""
    starts = _read(spark, f"{out}/starts", STARTS)
    if before is None:
        return starts.where(F.lit(False)).select(*ATTEMPT)
    low, high = (F.timestamp_micros(F.lit(t)) - F.lit(limit) for t in (before, newest))
    return starts.where(F.col("day").between(utc_date(low), utc_date(high)) & F.col("ts").between(low, high)).select(*ATTEMPT)


def _judge(spark: SparkSession, batch: DataFrame, version: int, out: str, limit: dt.timedelta) -> None:
    """Store a batch's starts and ends, and write the alarms that it raises, settles or withdraws."""
    newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
    if newest is None:
        return
    before = _read(spark, f"{out}/clock", CLOCK).where(F.col("version") < version).agg(F.max("newest")).first()[0]
    newest = max(newest, before or newest)

    rows = batch.where(F.col("kind").isin("start", "end")).select(
        "id", F.coalesce("attempt", F.lit(0)).cast("smallint").alias("attempt"), "seq", "kind", "ts", "outcome",
        F.coalesce(id_folder(F.col("id")), F.lit("none")).alias("id_day"),
    ).persist()
    rows.write.mode("append").partitionBy("id_day").parquet(f"{out}/events")
    starts = rows.where("kind = 'start'").select(*ATTEMPT, "ts", utc_date(F.col("ts")).alias("day"))
    starts.write.mode("append").partitionBy("day").parquet(f"{out}/starts")

    touched = rows.select(*ATTEMPT).unionByName(_due_starts(spark, out, before, newest, limit)).distinct()
    # One value a day, so a short list; it lets the scans skip all other days.
    id_day = F.coalesce(id_folder(F.col("id")), F.lit("none"))
    days = [r[0] for r in touched.select(id_day).distinct().collect()]
    events = _read(spark, f"{out}/events", EVENTS).where(F.col("id_day").isin(days)).join(touched, ATTEMPT, "left_semi")
    started, ended = (F.when(F.col("kind") == kind, F.col("seq")) for kind in ("start", "end"))
    attempts = events.groupBy(*ATTEMPT).agg(
        F.min_by("ts", started).alias("started_at"), F.min_by(F.struct("ts", "outcome"), ended).alias("end")
    )
    attempts = attempts.where("started_at IS NOT NULL").withColumn("stalled_at", F.col("started_at") + F.lit(limit))
    stalled = F.coalesce("end.ts", F.timestamp_micros(F.lit(newest))) > F.col("stalled_at")
    attempts = attempts.select(*ATTEMPT, "started_at", "stalled_at", F.col("end.outcome").alias("outcome"), stalled.alias("stalled"))

    alarms = _read(spark, f"{out}/alarms", ALARMS).where(F.col("id_day").isin(days) & (F.col("version") < version))
    now = F.struct("started_at", "stalled_at", "outcome", "stalled")
    changed = (F.col("stalled") | F.col("held.stalled")) & ~now.eqNullSafe(F.col("held"))
    news = attempts.join(_latest(alarms), ATTEMPT, "left").where(changed).drop("held")
    news = news.withColumns({"version": F.lit(version).cast("bigint"), "id_day": id_day})
    news.write.mode("append").partitionBy("id_day").parquet(f"{out}/alarms")
    rows.unpersist()
    # Last, so that a batch that fails before it is judged again from the same time.
    spark.createDataFrame([(newest, version)], CLOCK).coalesce(1).write.mode("append").parquet(f"{out}/clock")


def start_stall_alarms(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    limit_seconds: int = DEFAULT_ATTEMPT_TIMEOUT_SECONDS,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Watch an event log for attempts that take more than ``limit_seconds``; ``out`` holds the alarms."""
    limit = dt.timedelta(seconds=limit_seconds)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        _judge(batch.sparkSession, batch, batch_id, out, limit)

    writer = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stalled(spark: SparkSession, out: str) -> DataFrame:
    """The alarms that stand: attempts that exceeded the limit, with their outcome if they ended since."""
    latest = _latest(_read(spark, f"{out}/alarms", ALARMS)).where("held.stalled")
    return latest.select(*ATTEMPT, "held.started_at", "held.stalled_at", "held.outcome")
