"""Jobs that keep the crawl going, against plain Python: lookups to plan or queue, vanished fields, stalled attempts, the archive's folders."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from compare import spark_rows
from test_stored_register import START, observations, periods
from trademill.operators import marks as mk
from trademill.operators.archive import archived_files, read_archive
from trademill.operators.pages import detail_pages
from trademill.operators.register import recrawl_plan
from trademill.operators.worklist import case_lookups
from trademill.plans import stored_register as stored
from trademill.streaming import stalls


def test_lookups_are_planned_by_expected_changes(spark):
    rows = observations(spark).withColumn("application_number", F.concat("application_number", F.substring("name", -1, 1))).cache()
    visits = rows.where("application_number IS NOT NULL").collect()
    now = max(r.collected_at for r in visits)
    changes = defaultdict(lambda: -1)
    for office, number, *_ in periods(visits):
        changes[office, number] += 1
    want = []
    for key, n in changes.items():
        times = [r.collected_at for r in visits if (r.office_code, r.application_number) == key]
        days = [span / dt.timedelta(days=1) for span in (now - max(times), max(times) - min(times))]
        want.append((-round((n + 1) * days[0] / (30 + days[1]), 6), key[0] or "", key[1], n, max(times)))
    want = [(office or None, number, n, seen, place, now.date() + dt.timedelta(days=1 + (place - 1) // 7))
            for place, (_, office, number, n, seen) in enumerate(sorted(want), 1)]
    got = recrawl_plan(rows, budget=7).orderBy("place").drop("expected_changes").collect()
    assert [tuple(r) for r in got] == want and len(want) > 20


def test_the_greatest_record_of_an_id_holds_in_any_order(spark, scratch):
    rows = observations(spark).where("application_number IS NOT NULL")
    first, second = (rows.withColumn("path", F.lit(p)).withColumn("name", F.concat(F.lit(p), "name")) for p in ("a", "b"))
    read = []
    for name, deliveries in (("up", (first, second, first)), ("down", (second, first))):
        for delivery in deliveries:
            stored.merge_register(spark, delivery, f"{scratch}/{name}")
        stored.compact_register(spark, f"{scratch}/{name}", f"{scratch}/{name}-compacted")
        stored.merge_register(spark, first, f"{scratch}/{name}-compacted")
        read += [spark_rows(stored.read_register(spark, f"{scratch}/{name}{end}")) for end in ("", "-compacted")]
    assert read[0] == read[1] == read[2] == read[3]
    assert all(r[4].startswith("b") for r in read[0]) and sum(r[5] for r in read[0]) == rows.count()


def test_archive_folders_are_chosen_by_environment_and_day(spark, scratch):
    owner, want = "01HTGBXSM600A2NQZ3SV41X527", set()
    for env, day, data in (("live", "20240401", b"one"), ("live", "20240403", b""), ("test", "20240402", b"three")):
        path = os.path.join(scratch, "old", env, day, owner)
        os.makedirs(path)
        for name in (f"{owner}_content.html", "note.txt"):
            with open(os.path.join(path, name), "wb") as f:
                f.write(data)
        want.add((env, dt.date.fromisoformat(day), owner, "content", len(data), hashlib.sha256(data).hexdigest()))

    def read(*choice):
        return {tuple(r) for r in archived_files(read_archive(spark, scratch, *choice)).drop("path").collect()}

    assert read() == want
    assert read("live") == {r for r in want if r[0] == "live"}
    assert read(None, dt.date(2024, 4, 2), dt.date(2024, 4, 3)) == {r for r in want if r[1].day in (2, 3)}
    assert read("live", dt.date(2024, 4, 2), dt.date(2024, 4, 2)) == read("none") == set()
    opened = read_archive(spark, scratch, "test").inputFiles()
    assert opened and all("/test/20240402/" in f for f in opened)


def test_stall_alarms_do_not_depend_on_how_the_log_is_split(spark, scratch):
    rng = random.Random(4)
    limit, rows = 3600, []
    for i in range(120):
        start = START + dt.timedelta(minutes=rng.randrange(6000))
        name = f"01HQY{i:05}00A2NQZ3SV41X52"
        if i % 10:
            rows.append((name, 0, 10 * i, "start", start, None))
        if i % 12 == 5:  # a later start event, which does not count
            rows.append((name, 0, 10 * i + 1, "start", start + dt.timedelta(hours=9), None))
        if i % 4:
            rows.append((name, 0, 10 * i + 2, "end", start + dt.timedelta(seconds=rng.choice([60, limit, limit + 1, 40_000])), "Success"))
    newest = max(r[4] for r in rows)
    want = set()
    for name in {r[0] for r in rows}:
        first = {r[3]: r for r in sorted(rows, key=lambda r: -r[2]) if r[0] == name}
        if "start" in first:
            due = first["start"][4] + dt.timedelta(seconds=limit)
            end = first.get("end")
            if (end[4] if end else newest) > due:
                want.add((name, 0, first["start"][4], due, end and end[5]))
    schema = "id string, attempt smallint, seq bigint, kind string, ts timestamp, outcome string"
    rng.shuffle(rows)
    for parts in (1, 4):
        source, out, saved = (os.path.join(scratch, f"{n}{parts}") for n in ("in", "out", "saved"))
        for i in range(parts):  # the stream is stopped and started again for each part
            spark.createDataFrame(rows[i::parts] + rows[:3], schema).coalesce(1).write.mode("append").parquet(source)
            stalls.start_stall_alarms(spark, source, spark.read.parquet(source).schema, out, saved, limit).awaitTermination()
        assert {tuple(r) for r in stalls.read_stalled(spark, out).collect()} == want
        alarms = spark.read.parquet(f"{out}/alarms")
        assert alarms.count() == alarms.select("id", "started_at", "outcome", "stalled", "version").distinct().count()
    assert alarms.where("NOT stalled").count() > 0 and len(want) > 30
