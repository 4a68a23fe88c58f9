"""Hard negatives: rows of another label that score nearly as high for an anchor as its own kind.

Every vector is turned by one random rotation and kept as the signs of its components, one bit each,
together with its length and its alignment, the cosine between the turned vector and its code. For an anchor,
popcounts give the product with a code. What the code misses of a vector stands at a right angle to the code,
so by the Cauchy-Schwarz inequality the true score lies in an interval around the estimate, for certain.
Only rows whose interval reaches into the wanted range are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trademill.llm.fixed_point import rows_of_numbers
from trademill.sources.tables import materialize

ANCHORS = 1 << 14  #: anchors in one task
ROWS = 1 << 13  #: rows that they meet there
PLANES = 6  #: bits of an anchor's components in the estimate


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation of vectors with ``size`` components."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


class SignCodes(NamedTuple):
    """One-bit codes of some vectors, with the vectors' lengths and their alignment to the codes."""

    words: np.ndarray
    lengths: np.ndarray
    alignments: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray) -> SignCodes:
        turned = vectors @ turn
        lengths = np.linalg.norm(turned, axis=1)
        alignments = np.abs(turned).sum(axis=1) / np.maximum(lengths, 1e-300) / np.sqrt(len(turn))
        return cls(_words(turned > 0), lengths, np.minimum(alignments, 1))

    def intervals(self, anchor: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds below and above the products of ``anchor`` with the vectors."""
        turned = anchor @ turn
        length, low = np.linalg.norm(turned), turned.min()
        step = max((turned.max() - low) / ((1 << PLANES) - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * levels
        off = np.linalg.norm(turned - rounded)
        ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        inside = np.zeros(len(ones), np.int64)
        for plane, word in enumerate(_words(levels >> np.arange(PLANES)[:, None] & 1 > 0)):
            inside += np.bitwise_count(self.words & word).sum(axis=1, dtype=np.int64) << plane
        along = (2 * (low * ones + step * inside) - rounded.sum()) / np.sqrt(len(turn))
        # The anchor's share at a right angle to the code, at most, meets the vector's share there.
        across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - off, 0) ** 2, 0))
        reach = self.alignments * off + np.sqrt(1 - self.alignments**2) * across
        reach = self.lengths * (reach + 1e-6 * length) + 1e-6  # more than rounding can amount to
        return self.lengths * self.alignments * along - reach, self.lengths * self.alignments * along + reach


class Block:
    """Rows of one task, in the order of their ids: labels, codes and whole-number vectors."""

    def __init__(self, rows: pa.Table, turn: np.ndarray) -> None:
        rows = rows.sort_by("id").combine_chunks()
        self.turn, self.scored = turn, 0
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        words = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), -1)
        self.codes = SignCodes(words, rows["length"].to_numpy(), rows["alignment"].to_numpy())
        self.vectors = rows_of_numbers(rows["vector"].combine_chunks()).astype(np.int64)

    def only(self, chosen: np.ndarray) -> Block:
        """The same, with some of the rows."""
        part = object.__new__(Block)
        part.turn, part.scored = self.turn, 0
        part.ids, part.labels, part.vectors = self.ids[chosen], self.labels[chosen], self.vectors[chosen]
        part.codes = SignCodes(*(column[chosen] for column in self.codes))
        return part

    def best(self, anchor: np.ndarray, wanted: np.ndarray, ranges: list[tuple[float, float]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, its ``k`` highest: ids and scores of ``wanted`` rows, ties by smaller id."""
        low, high = self.codes.intervals(anchor.astype(float), self.turn)
        left = np.zeros(len(low), bool)
        for least, most in ranges:
            possible = wanted & (high >= least) & (low <= most)
            certain = low[possible & (low >= least) & (high <= most)]
            if len(certain) >= k:  # so many reach at least this score
                possible &= high >= np.partition(certain, -k)[-k]
            left |= possible
        rows = np.flatnonzero(left)
        self.scored += len(rows)
        scores = self.vectors[rows] @ anchor
        for least, most in ranges:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            inside = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            yield self.ids[rows[inside]], scores[inside]


def _one_bit_codes(rows: DataFrame, turn: np.ndarray) -> DataFrame:
    """``rows`` (``id``, ``label``, ``vector``) with each vector's code, length and alignment."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = SignCodes.of(rows_of_numbers(batch["vector"]).astype(float), turn)
                words = pa.array([w.tobytes() for w in codes.words], pa.binary())
                columns = [*batch.columns, words, pa.array(codes.lengths), pa.array(codes.alignments)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "code", "length", "alignment"])

    added = StructType.fromDDL("code binary, length double, alignment double")
    return rows.mapInArrow(encode, StructType([*rows.schema, *added]))


def _meet(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``search`` finds for each block of anchors in each block of rows; blocks are of bounded size."""
    down, across = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHORS), (rows, ROWS)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("down", dealt(down)).withColumn("across", every(across))
    right = rows.withColumn("across", dealt(across)).withColumn("down", every(down))
    return left.groupBy("down", "across").cogroup(right.groupBy("down", "across")).applyInArrow(search, schema)


def mine_negatives(
    df: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    key: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``df`` holds vectors of whole numbers, all of one length; a score is the product of two of them. Anchors
    are the rows for which the SQL condition ``is_anchor`` holds. An anchor's positives are the other rows of
    its label with the highest scores. Its negatives for one of them are the rows of other labels with the
    highest scores among those from ``least`` to ``most`` percent of the positive's. There are up to
    ``positives`` and ``negatives`` of them; ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without a key (a whole number), label or vector take no part. Of rows with the
    same key one counts, that of the smallest label and vector. Every row is looked at; nothing is approximate.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.expr(is_anchor).alias("anchor"))
    rows = rows.dropna(subset=["id", "label", "vector"]).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = rows.select("id", "row.*")
    first = rows.select("vector").first()
    turn = rotation(len(first["vector"]) if first else 1)
    rows = materialize(_one_bit_codes(rows, turn))
    anchors = rows.where("anchor").select("id", "label", "vector")

    def find_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(own) and len(others):
            block = Block(others, turn)
            ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
            vectors = rows_of_numbers(own["vector"].combine_chunks()).astype(np.int64)
            for each in np.unique(labels):
                alike = block.only(block.labels == each)
                for i in np.flatnonzero(labels == each) if len(alike.ids) else ():
                    for best, scores in alike.best(vectors[i], alike.ids != ids[i], [(-np.inf, np.inf)], positives):
                        found += [(ids[i], p, s) for p, s in zip(best, scores)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), ["id", "positive_id", "positive_score"])

    near = _meet(anchors, rows, find_positives, "id long, positive_id long, positive_score long")
    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(near, "id"))

    def find_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int, int]] = []
        if len(own) and len(others):
            block = Block(others, turn)
            vectors = rows_of_numbers(own["vector"].combine_chunks()).astype(np.int64)
            for anchor, of, v, pairs in zip(own["id"].to_pylist(), own["label"].to_numpy(), vectors, own["positives"].to_pylist()):
                ranges = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in pairs]
                for p, (best, scores) in zip(pairs, block.best(v, block.labels != of, ranges, negatives)):
                    found += [(anchor, p["positive_id"], p["positive_score"], n, s) for n, s in zip(best, scores)]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table(list(columns), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _meet(
        anchors, rows, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
