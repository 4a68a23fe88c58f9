"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

Nearest entries are found by Orchard's search. Every entry has a list of the others, nearest first.
From the best entry so far, its list is tried in order: an entry more than twice as far from it as
the vector can't be nearer to the vector, so there the search ends. A better entry takes over with its own
list; entries that were tried once are marked and not measured again.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.fixed_point import rows_of_numbers
from trademill.llm.workers import kept, keyed

ROWS = 4096  #: vectors that are searched for side by side


def split_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Rows of numbers as (row, part, position); zeros fill up a length that the parts don't divide."""
    width = -(-vectors.shape[1] // parts)
    return np.pad(vectors, ((0, 0), (0, width * parts - vectors.shape[1]))).astype(np.int64).reshape(len(vectors), parts, width)


class EntryLists:
    """The entries of all codebooks, (part, entry, position), with their sorted neighbour lists."""

    def __init__(self, codebooks: np.ndarray) -> None:
        self.entries = codebooks
        gaps = np.square(codebooks[:, :, None] - codebooks[:, None]).sum(axis=3)
        self.neighbours = np.argsort(gaps, axis=2, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=2)
        self.measured = 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For (row, part, position), the nearest entry of every part and its squared distance.

        Of equally near entries, the first one counts.
        """
        rows, parts, width = vectors.shape
        points, part = vectors.reshape(-1, width), np.tile(np.arange(parts), rows)
        best, place = np.zeros((2, len(points)), np.int64)
        apart = np.square(points - self.entries[part, 0]).sum(axis=1)
        tried = np.zeros((len(points), self.entries.shape[1]), bool)
        tried[:, 0] = True
        going = np.arange(len(points))
        while len(going):
            where = part[going], best[going], place[going]
            near = self.gaps[where] <= 4 * apart[going]  # distances are squared
            going, entry = going[near], self.neighbours[where][near]
            place[going] += 1
            fresh = ~tried[going, entry]
            point, entry = going[fresh], entry[fresh]
            tried[point, entry] = True
            distance = np.square(points[point] - self.entries[part[point], entry]).sum(axis=1)
            self.measured += len(point)
            better = (distance < apart[point]) | ((distance == apart[point]) & (entry < best[point]))
            point = point[better]
            best[point], apart[point], place[point] = entry[better], distance[better], 0
            going = going[place[going] < tried.shape[1]]
        return best.reshape(rows, parts), apart.reshape(rows, parts)


def learn_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, key: str = "vec_id", vector: str = "vector"
) -> np.ndarray:
    """Codebooks, as (part, entry, position), for vectors of whole numbers that are all of one length.

    Each starts as that part of the vectors with the smallest keys: ``entries`` of them, at most 256, or all if fewer. In each
    round every entry moves to the mean, rounded down, of the parts that are nearest to it; one without any
    stays. ``vectors`` are read once a round, and what a task sends on doesn't grow with them.
    """
    first = vectors.orderBy(key, vector).limit(entries).collect()
    start = np.array([r[vector] for r in first], np.int64).reshape(len(first), len(first[0][vector]) if first else 0)
    codebooks = np.ascontiguousarray(split_parts(start, parts).transpose(1, 0, 2))
    numbers = vectors.select(F.col(vector).alias("vector"))
    for _ in range(rounds if len(first) else 0):
        lists, shape = EntryLists(codebooks), codebooks.shape

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sums of the parts nearest to each entry, and in the last column their number."""
            totals = np.zeros((shape[0] * shape[1], shape[2] + 1), np.int64)
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    own = split_parts(rows_of_numbers(batch["vector"].slice(start, ROWS)), parts)
                    cells = (lists.nearest(own)[0] + np.arange(parts) * shape[1]).ravel()
                    np.add.at(totals, cells, np.pad(own.reshape(-1, shape[2]), ((0, 0), (0, 1)), constant_values=1))
            used = np.flatnonzero(totals.any(axis=1).repeat(totals.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["cell", "total"])

        shares = numbers.mapInArrow(add, "cell long, total long")
        sums = dict(shares.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
        moved = codebooks.copy()
        for number, entry in enumerate(moved.reshape(-1, shape[2])):
            *total, count = (int(sums.get(number * (shape[2] + 1) + i, 0)) for i in range(shape[2] + 1))
            if count:
                entry[:] = [t // count for t in total]
        if (moved == codebooks).all():  # further rounds change nothing
            break
        codebooks = moved
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row per input row: the key, ``code`` (a byte for each part, the number of its nearest entry) and
    ``error``, the squared distance between the vector and what its code stands for.

    ``vectors`` hold whole numbers and are as long as those that the codebooks were learned from.
    """
    shared, name = vectors.sparkSession.sparkContext.broadcast(codebooks), f"codebooks {uuid4()}"  # parts x entries
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = kept(name, lambda: EntryLists(shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                codes, errors = lists.nearest(split_parts(rows_of_numbers(part["vector"]), parts))
                codes = [row.tobytes() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.array(codes, pa.binary()), pa.array(errors.sum(axis=1))], ["key", "code", "error"]
                )

    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return rows.mapInArrow(encode, keyed(rows, "code binary, error long")).withColumnRenamed("key", key)
