"""Sums and samples of bounded size over whole tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_SCHEMA = "slot int, total binary"
_FRACTIONS = 1 << 20


def slots(total: np.ndarray, n: int) -> pa.RecordBatch:
    """A task's share of a sum, cut into ``n`` rows so that many tasks can add up the shares."""
    parts = np.array_split(np.ascontiguousarray(total, np.float64).ravel(), n)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(n), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slot", "total"]
    )


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, total in zip(batch["slot"].to_pylist(), batch["total"]):
            values = np.frombuffer(total.as_buffer(), np.float64)
            sums[slot] = sums[slot] + values if slot in sums else values
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
        ["slot", "total"],
    )


def sum_slots(shares: DataFrame, size: int) -> np.ndarray:
    """Add up the shares that tasks made with :func:`slots`; the sum of ``size`` numbers comes back.

    Each slot is summed in one task as its shares stream by. An empty input sums to zeros.
    """
    rows = shares.repartition("slot").mapInArrow(_add_slots, SLOT_SCHEMA).collect()
    if not rows:
        return np.zeros(size)
    return np.concatenate([np.frombuffer(r["total"], np.float64) for r in sorted(rows, key=lambda r: r["slot"])])


def sample_per_class(df: DataFrame, label: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all rows of smaller classes), chosen by a hash of ``key``.

    The choice depends on the rows alone, not on how they are split into partitions.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect() if r[label] is not None}
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(_FRACTIONS))
    for value, count in sorted(counts.items()):
        if count:
            chosen = chosen | ((F.col(label) == F.lit(value)) & (place < int(_FRACTIONS * per_class / count) + 1))
    return df.where(chosen)
