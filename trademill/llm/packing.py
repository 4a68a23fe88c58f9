"""Packing of tokenized documents into training sequences by best fit.

Documents are cut into pieces of at most one sequence. The pieces then go, longest first, each
into the fullest sequence that still has room. Pieces of one length are interchangeable, so the
plan needs only how many there are of each: it is made for whole runs of equal pieces at once, and
every piece finds its place by its number among those of its length. The plan's size depends on
the sequence length, not on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trademill.llm.word_pieces import byte_letters
from trademill.llm.workers import kept, keyed
from trademill.sources.tables import materialize

MEMO_CHUNKS = 200_000  #: of less than 40 characters each: some 40 MB
#: How a byte-level vocabulary splits text before merging; white space belongs to the word after it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ODD_SPACES = re.compile(r"\s\s|^\s|\s$")
_WORD_GAPS = re.compile(r"(?<=\S) (?=\S)")


class Merges(NamedTuple):
    """Token ids by byte string, which rank the merges, too, and ids of strings that are tokens wherever they stand."""

    ranks: dict[bytes, int]
    added: dict[str, int]


def read_merges(path: str) -> Merges:
    """The merges of a byte-level ``tokenizer.json``."""
    import json

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    letters = byte_letters()
    return Merges({bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in added}, added)


class Tokenizer(dict):
    """Token ids as little-endian 32-bit bytes; remembers those of the chunks between single spaces."""

    def __init__(self, merges: Merges) -> None:
        from tiktoken import Encoding

        self._merges = Encoding("merges", pat_str=SPLIT, mergeable_ranks=merges.ranks, special_tokens=merges.added)
        self._added = tuple(merges.added)

    def __missing__(self, chunk: str) -> bytes:
        if any(a in chunk for a in self._added):
            ids = self._merges.encode(chunk, allowed_special="all")
        else:
            ids = self._merges.encode_ordinary(chunk)
        ids = np.array(ids, "<u4").tobytes()
        if len(chunk) < 40:
            if len(self) >= MEMO_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        # A single space between two other characters always starts a token.
        first, *others = _WORD_GAPS.split(text) if _ODD_SPACES.search(text) else text.split(" ")
        return self[first] + b"".join([self[" " + chunk] for chunk in others])


def tokenize_pieces(
    df: DataFrame, merges: Merges, end_id: int, capacity: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every whole text and ``end_id``, in pieces of at most ``capacity``.

    Returns the key, ``piece`` (from 0), ``start`` (ids of the document before the piece), ``length``
    and ``ids`` (little-endian 32-bit binary). All pieces but the first are full. A NULL or empty
    text is a single piece with ``end_id`` alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(merges)  # the size of the vocabulary file
    name, end = f"merges {uuid4()}", np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept(name, lambda: Tokenizer(shared.value))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(part["text"]):
                    tokens = tokenizer.encode(text.as_py() or "") + end
                    stop = (len(tokens) // 4 - 1) % capacity + 1
                    begin = piece = 0
                    while begin < len(tokens) // 4:
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(begin)
                        ids.append(tokens[4 * begin : 4 * stop])
                        begin, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["key", "piece", "start", "length", "ids"],
                )

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, keyed(rows, "piece int, start long, length long, ids binary")).withColumnRenamed("key", key)


class Placement(NamedTuple):
    """Pieces number ``first`` to ``stop`` of a length go to ``sequence`` and on, ``each`` in one, from ``offset``."""

    length: int
    first: int
    stop: int
    sequence: int
    each: int
    offset: int


class RoomTree:
    """A segment tree over remaining capacities: the smallest open one that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.size
        self.open[node] = is_open
        while node := node // 2:
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        node = need + self.size
        if self.open[node]:
            return need
        while node > 1:  # up, until something to the right is open
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                break
            node //= 2
        else:
            return None
        while node < self.size:
            node = 2 * node + (not self.open[2 * node])
        return node - self.size


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing for ``counts`` pieces of each length, by runs of sequences filled alike."""
    tree, rooms = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    plan: list[Placement] = []
    opened = 0

    def keep(room: int, sequence: int, n: int) -> None:
        if n and room:
            rooms[room].append((sequence, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                sequence, n = opened, -(-(total - done) // each)
                opened += n
            else:
                each = room // length
                sequence, n = rooms[room].pop()
                tree.set(room, bool(rooms[room]))
            # A sequence takes all that fit before the next one gets any: it stays the fullest with room.
            alike = min(n, (total - done) // each)
            for filled, inside in ((alike, each), (min(1, n - alike), total - done - alike * each)):
                if filled and inside:
                    plan.append(Placement(length, done, done + filled * inside, sequence, inside, capacity - room))
                    keep(room - inside * length, sequence, filled)
                    done, sequence, n = done + filled * inside, sequence + filled, n - filled
                if done == total:
                    break
            keep(room, sequence, n)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into as few sequences as best fit needs.

    Pieces fill their sequence from offset 0 without gaps. A piece whose length is NULL, below 1 or
    over ``capacity`` fits nowhere and gets NULL for both.
    """
    columns = pieces.columns
    spread = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.withColumn("__order", F.xxhash64(*columns)).withColumn("__part", F.pmod("__order", F.lit(spread)))
    rows = materialize(rows)
    groups = rows.groupBy(F.col(length).alias("__length"), F.col("__part").alias("__of")).agg(F.count("*").alias("__n"))
    groups = materialize(groups.where(F.col("__length").between(1, capacity)))
    counts = {r["__length"]: r["n"] for r in groups.groupBy("__length").agg(F.sum("__n").alias("n")).collect()}
    before = Window.partitionBy("__length").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("__length", "__of", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(length, "__part").orderBy("__order")
    rows = rows.withColumn("__number", F.row_number().over(within) - 1)
    rows = rows.join(groups, (F.col(length) == F.col("__length")) & (F.col("__part") == F.col("__of")), "left")
    rows = rows.withColumn("__number", F.col("__number") + F.col("__before")).drop("__length")
    plan = pieces.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity), "__length long, __first long, __stop long, __sequence long, __each long, __offset long"
    )
    inside = (F.col(length) == F.col("__length")) & (F.col("__number") >= F.col("__first")) & (F.col("__number") < F.col("__stop"))
    place = F.col("__number") - F.col("__first")
    return rows.join(F.broadcast(plan), inside, "left").select(  # a few rows per length up to capacity
        *columns,
        (F.col("__sequence") + F.floor(place / F.col("__each"))).alias("sequence_id"),
        (F.col("__offset") + (place % F.col("__each")) * F.col(length)).alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``: the ids of each sequence's pieces, joined in order of their offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(joined.alias("ids"))
