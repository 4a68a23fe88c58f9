"""Attempts open at once, error templates and counted applicants against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from trademill.plans.stored_register import add_applicants, read_applicants

START = dt.datetime(2024, 3, 1, 22, tzinfo=dt.timezone.utc)


def test_applicants_are_counted_once_over_deliveries(spark, scratch):
    rng = random.Random(2)
    rows = [
        (dt.date(2023, 1 + i % 2, 1) if i % 50 else None, [(f"firm {rng.randint(0, 900)}",), (None,)], [("9",), (str(i % 3),), (None,)]) for i in range(4000)
    ]
    rows += [(dt.date(2022, 1, 1), None, [("9",)]), (dt.date(2022, 1, 1), [(None,)], [("9",)])]
    marks = spark.createDataFrame(rows, "application_date date, applicants array<struct<name:string>>, classifications array<struct<nice_class:string>>")
    want = defaultdict(set)
    for day, applicants, classes in rows:
        for (c,) in classes if day else ():
            for period in (day.strftime("%Y-%m"), day.strftime("%Y")):
                want[c, period] |= {n for (n,) in applicants or () if n}
    want = {key: len(names) for key, names in want.items() if key[0]}
    once, split = os.path.join(scratch, "once"), os.path.join(scratch, "split")
    add_applicants(marks, once)
    for part in (*marks.randomSplit([1.0, 2.0, 1.0], 3), marks.limit(500)):
        add_applicants(part, split)
    one, other = ({(r.nice_class, r.period): r.applicants for r in read_applicants(spark, path).collect()} for path in (once, split))
    assert one == other and one.keys() == want.keys()
    assert all(abs(one[key] - n) <= max(1, 0.05 * n) for key, n in want.items())
