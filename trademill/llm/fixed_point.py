"""Vectors as whole numbers, so that distances and products are exact."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.workers import keyed


def rows_of_numbers(column: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long as an array with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fixed_point(df: DataFrame, factor: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector``: every component times ``factor``, rounded down to a whole number.

    Left out are vectors that are NULL or empty, hold NULL or non-finite components, or differ in length from
    most others (of equally frequent lengths the smallest counts), and those with numbers so large that a
    squared distance might not fit 64 bits (above 2**27 for 64 components).
    """
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where("size(vector) > 0")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    largest = isqrt((1 << 60) // max(size, 1))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), size))
            numbers = np.floor(rows_of_numbers(batch["vector"]) * factor) if batch.num_rows else np.zeros((0, size))
            usable = (np.abs(numbers) <= largest).all(axis=1)  # NULL reads as NaN, which is no less
            numbers = numbers[usable].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * size), pa.array(numbers.ravel()))
            yield pa.RecordBatch.from_arrays([batch["key"].filter(pa.array(usable)), lists], ["key", "vector"])

    return rows.mapInArrow(convert, keyed(rows, "vector array<int>")).withColumnRenamed("key", key)
