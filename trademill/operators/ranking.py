"""Ranks without hot windows.

A ``Window`` with no ``partitionBy`` pulls every row into one task, and a window partitioned
by a key pulls every row of that key into one task - a problem when one key (a day, an
office) holds a large share of the rows. ``grouped_rank`` instead sorts the rows by
``(group, order)`` with range partitioning, which splits even a single huge group across many
partitions, numbers rows inside each partition with ``monotonically_increasing_id`` (partition
id in the high bits, row index in the low bits), and adds per-(partition, group) offsets from
a small statistics table: one row per partition and group present in it. The numbered rows
are read twice (statistics, then ranks), so they are materialized once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trademill.sources.tables import materialize

_LOW_BITS = (1 << 33) - 1


def grouped_rank(
    df: DataFrame, group: list[str], order: list[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank by ``order`` within each ``group``; the order must be total."""
    cols = [F.col(c) for c in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = df.orderBy(*cols).withColumn("__mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("__part", F.shiftright("__mid", 33))
    numbered = materialize(numbered)
    keys = ["__part", *group]
    stats = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    earlier = Window.partitionBy(*[F.col(g) for g in group]).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Rows of one group sit in consecutive partitions; a group's rank restarts at its first one.
    stats = stats.select(*keys, "__first", (F.sum("__n").over(earlier) - F.col("__n")).alias("__offset"))
    ranked = numbered.join(stats, [numbered[k].eqNullSafe(stats[k]) for k in keys])
    ranked = ranked.select(
        numbered["*"],
        (stats["__offset"] + numbered["__mid"] - stats["__first"] + 1).cast("int").alias(rank_col),
    )
    return ranked.drop("__mid", "__part")


def global_rank(df: DataFrame, order: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``order`` over all rows; the order must be total."""
    return grouped_rank(df, [], order, rank_col)
