"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Every text becomes a set of hashed shingles; equal sets are one *text* from here on.
2. Tasks that each own a share of all shingles count how many texts use one. A shingle of a single
   text can't be shared, so only its number matters; the others go back to their texts.
3. Two similar sets must share one of the rarest shingles of each (the longer prefix than which
   they can't differ). Texts without such a partner leave; the others fall into small groups.
4. Inside a group, each text is searched for among the others by T-occurrence: similarity needs an
   overlap of T shingles, so the inverted lists of its shingles must name a partner T times. The
   short lists are merged with a heap; the longest are only probed, by binary search, for what
   the short ones have found (DivideSkip).
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby
from math import log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trademill.llm.textblocks import LOWER, PLAIN_WORDS, SpanHasher, TextBlock, mix, text_blocks, token_spans
from trademill.llm.workers import keyed
from trademill.operators.components import connected_components
from trademill.sources.tables import materialize

BATCH = 1 << 20  #: shingles that a task sorts at once before it deals them out
GROUP = 128  #: texts of a group that are searched against as many others in one task
VOLUME = 1 << 18  #: about as many shingles may those texts have together, unless a single one has more
PART = 1 << 20  #: about as many shingles are counted at once
_PACKED = "part int, texts binary, sizes binary, counts binary, shingles binary, uses binary"
_SKIP = 0.0085  #: weighs the cost of probing long lists against merging them


def shingle_sets(block: TextBlock, words: int) -> list[np.ndarray]:
    """For each row, its distinct shingles of ``words`` words as sorted hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer words has
    its whole sequence as its only shingle; one without words has none.
    """
    starts, ends, before = token_spans(block, PLAIN_WORDS)
    hashes = SpanHasher(LOWER[block.data])(starts, ends)
    sets = []
    for first, stop in zip(before[:-1].tolist(), before[1:].tolist()):
        width = min(words, stop - first)
        if not width:
            sets.append(hashes[:0])
            continue
        total = np.full(stop - first - width + 1, width, np.uint64)
        for shift in range(width):
            total = mix(total * np.uint64(0xD6E8FEB86659FD93) + hashes[first + shift : stop - width + 1 + shift])
        sets.append(np.unique(total))
    return sets


def _text_id(shingles: np.ndarray) -> int:
    """One 63-bit number for equal sets."""
    both = np.array([shingles.sum(), np.bitwise_xor.reduce(shingles) + np.uint64(len(shingles))], np.uint64)
    return int(mix(mix(both[:1]) + both[1:])[0] >> np.uint64(1))


def describe_texts(df: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``key``, ``size`` (number of shingles) and ``text_id`` (NULL without shingles) of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for block in text_blocks(batch["text"]) for s in shingle_sets(block, words)]
            ids = pa.array([_text_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(map(len, sets), pa.int64()), ids], ["key", "size", "text_id"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(describe, keyed(rows, "size long, text_id long"))


def _deal(parts: int, owner: np.ndarray, texts: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, uses: np.ndarray | None) -> pa.RecordBatch:
    """Pack entries for the parts that own them: a row per part, each run of one text with its id written once."""
    order = np.argsort(owner.astype(np.uint16) if parts <= 1 << 16 else owner, kind="stable")
    owner, texts, sizes, shingles = owner[order], texts[order], sizes[order], shingles[order]
    fresh = np.ones(len(texts), bool)
    fresh[1:] = (texts[1:] != texts[:-1]) | (owner[1:] != owner[:-1])
    fresh = np.flatnonzero(fresh)
    counts = np.diff(np.append(fresh, len(texts))).astype(np.uint32)
    cuts = np.searchsorted(owner, np.arange(parts + 1, dtype=owner.dtype))
    runs = np.searchsorted(fresh, cuts)
    rows = np.flatnonzero(np.diff(cuts))

    def spans(values: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([values[at[p] : at[p + 1]].tobytes() for p in rows], pa.binary())

    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), spans(texts[fresh], runs), spans(sizes[fresh].astype(np.uint32), runs), spans(counts, runs),
         spans(shingles, cuts), pa.nulls(len(rows), pa.binary()) if uses is None else spans(uses[order].astype(np.uint32), cuts)],
        ["part", "texts", "sizes", "counts", "shingles", "uses"],
    )


def _received(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Unpack what :func:`_deal` packed: text, size, shingle and (if sent) uses of every entry."""
    kinds = {"texts": np.int64, "sizes": np.uint32, "counts": np.uint32, "shingles": np.uint64, "uses": np.uint32}
    columns: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            columns[name] += [np.frombuffer(v.as_buffer(), kind) for v in batch[name] if v.is_valid]
    texts, sizes, counts, shingles, uses = (np.concatenate(columns.pop(name)) for name in kinds)
    return np.repeat(texts, counts), np.repeat(sizes, counts), shingles, uses


def _part_by_part(step: Callable[[list[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``step`` to each part by itself; a task receives its parts one after the other."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            owners = batch["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(owners)]
            for start, stop in zip(cuts, cuts[1:]):
                if held and stop > start and held[0]["part"][0].as_py() != owners[start]:
                    yield from step(held)
                    held = []
                held += [batch.slice(start, stop - start)] if stop > start else []
        if held:
            yield from step(held)

    return apply


def shared_shingles(df: DataFrame, words: int, percent: int, text: str, parts: int) -> DataFrame:
    """Texts that may have a similar one: ``text_id``, ``size``, ``shingles`` and ``probed``.

    ``shingles`` are those that other texts use, too, rarest first; the first ``probed`` of them are
    such that every text with ``percent`` similarity has one of them among its own first. The shingles
    are dealt out to ``parts``, each of which is counted at once.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each shingle, with its text, to the part that owns it."""
        sets: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            sizes, shingles = np.array([len(s) for s in sets]), np.concatenate(sets)
            texts = np.array([_text_id(s) for s in sets], np.int64)
            owner = (shingles % np.uint64(parts)).astype(np.int64)
            return _deal(parts, owner, np.repeat(texts, sizes), np.repeat(sizes, sizes), shingles, None)

        for batch in batches:
            for block in text_blocks(batch["text"]):
                found = [s for s in shingle_sets(block, words) if len(s)]
                sets, held = sets + found, held + sum(map(len, found))
                if held >= BATCH:
                    yield flush()
                    sets, held = [], 0
        if sets:
            yield flush()

    def count(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the texts of each shingle, and send back to them those of several."""
        texts, sizes, shingles, _ = _received(batches)
        order = np.lexsort((texts, shingles))
        texts, sizes, shingles = texts[order], sizes[order], shingles[order]
        once = np.ones(len(texts), bool)  # equal texts count as one
        once[1:] = (texts[1:] != texts[:-1]) | (shingles[1:] != shingles[:-1])
        texts, sizes, shingles = texts[once], sizes[once], shingles[once]
        firsts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)])
        uses = np.diff(np.append(firsts, len(shingles)))
        uses = np.repeat(uses, uses)
        several = np.flatnonzero(uses > 1)
        several = several[np.argsort(texts[several], kind="stable")]
        if len(several):
            yield _deal(parts, texts[several] % parts, texts[several], sizes[several], shingles[several], uses[several])

    def collect(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Order each text's shared shingles, and keep the texts that one of the rarest may link."""
        texts, sizes, shingles, uses = _received(batches)
        order = np.lexsort((shingles, uses, texts))
        texts, sizes, shingles = texts[order], sizes[order].astype(np.int64), shingles[order].view(np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], texts[1:] != texts[:-1]])[: len(texts)])
        stops = np.append(firsts[1:], len(texts))
        size = sizes[firsts]
        needed = -(-percent * size // 100)
        probed = np.minimum(size - needed + 1 - (size - (stops - firsts)), stops - firsts)
        kept = np.flatnonzero(probed > 0)
        lists = [shingles[firsts[i] : stops[i]] for i in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts[firsts[kept]], pa.int64()), pa.array(size[kept], pa.int64()),
             pa.array(lists, pa.list_(pa.int64())), pa.array(probed[kept], pa.int32())],
            ["text_id", "size", "shingles", "probed"],
        )

    posted = df.select(F.col(text).alias("text")).mapInArrow(post, _PACKED)
    counted = posted.repartition("part").sortWithinPartitions("part").mapInArrow(_part_by_part(count), _PACKED)
    counted = counted.repartition("part").sortWithinPartitions("part")
    return counted.mapInArrow(_part_by_part(collect), "text_id long, size long, shingles array<long>, probed int")


def find_similar(
    shingles: list[int], size: int, lists: dict[int, list[int]], sizes: list[int], percent: int
) -> Iterator[int]:
    """Positions of the indexed sets that are ``percent`` similar to a query set of ``size``.

    ``lists`` has the ascending positions of the sets that hold a shingle, ``sizes`` the sets' sizes.
    """
    needed = -(-percent * size // 100)  # of any similar set
    own = sorted((lists[s] for s in shingles if s in lists), key=len)
    if len(own) < needed:
        return
    skipped = min(needed - 1, int(needed / (_SKIP * log2(len(own[-1]) + 1) + 1)))
    short, long = own[: len(own) - skipped], own[len(own) - skipped :]
    for position, hits in groupby(heapq.merge(*short)):
        overlap = sum(1 for _ in hits)
        if overlap + skipped < needed:
            continue
        both = percent * (size + sizes[position])
        for rest, probed in zip(range(skipped, 0, -1), long):
            if (100 + percent) * (overlap + rest) < both:
                break
            at = bisect_left(probed, position)
            overlap += at < len(probed) and probed[at] == position
        if (100 + percent) * overlap >= both:
            yield position


def _search_group(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the texts of one group, or between two parts of a large one.

    A row per linked text: how many documents it is linked with here, and its smallest relative.
    """
    texts, sizes, weights = (rows[c].to_pylist() for c in ("text_id", "size", "documents"))
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    side = rows["side"].to_pylist()
    lists: dict[int, list[int]] = {}

    def shingles(i: int) -> list[int]:  # a long text's take much room as Python numbers: one text at a time
        return rows["shingles"][i].values.to_numpy().tolist()

    for i in (i for i, s in enumerate(side) if s == high):
        for s in shingles(i):
            lists.setdefault(s, []).append(i)
    links, root = [0] * len(texts), list(range(len(texts)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in (i for i, s in enumerate(side) if s == low):
        for j in find_similar(shingles(i), sizes[i], lists, sizes, percent):
            if low != high or i < j:
                links[i], links[j] = links[i] + weights[j], links[j] + weights[i]
                a, b = top(i), top(j)
                root[max(a, b, key=texts.__getitem__)] = min(a, b, key=texts.__getitem__)
    linked = [i for i, n in enumerate(links) if n]
    return pa.table(
        {"text_id": pa.array([texts[i] for i in linked], pa.int64()), "links": pa.array([links[i] for i in linked], pa.int64()),
         "relative": pa.array([texts[top(i)] for i in linked], pa.int64())}
    )


def similar_documents(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``n_shingles``, ``n_links`` and ``component_id``.

    Documents are linked when their shingle sets overlap in at least ``percent`` of their union.
    ``n_links`` counts the rows linked with this one, ``component_id`` is the smallest key that can be
    reached over links. Texts that are NULL, empty or blank have no shingles and no links. Every link
    is found; shingles are told apart by 64-bit hashes. All joins merge: their tables grow with the
    documents, and a broadcast would gather them on the driver.
    """
    rows = materialize(describe_texts(df, words, key, text))
    texts = rows.where("text_id IS NOT NULL").groupBy("text_id").agg(
        F.count("*").alias("documents"), F.min("key").alias("first"), F.first("size").alias("volume")
    )
    texts = materialize(texts)
    shingles = rows.agg(F.sum("size")).first()[0] or 0
    parts = max(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shingles // PART))
    shared = materialize(shared_shingles(df, words, percent, text, parts))

    # Texts that have one of their rarest shared shingles in common fall into one group.
    probes = shared.select("text_id", F.explode(F.slice("shingles", F.lit(1), F.col("probed"))).alias("shingle"))
    hubs = probes.groupBy("shingle").agg(F.min("text_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = probes.join(hubs.hint("merge"), "shingle").where("text_id <> hub").select("text_id", "hub")
    groups = connected_components(near, "text_id", "hub")

    # Groups of many or of very long texts are cut by size, so that sets in other than neighbouring sizes can't
    # be similar. Each size is cut into sides, and each side meets those of its own and of neighbouring sizes.
    members = groups.withColumnRenamed("node", "text_id").join(texts.drop("first").hint("merge"), "text_id")
    sides = F.greatest(F.ceil(F.count("*") / GROUP), F.least(F.count("*"), F.ceil(F.sum("volume") / VOLUME)))
    members = members.join(members.groupBy("component").agg(sides.alias("whole")).hint("merge"), "component")
    step = log(100 / percent) * (1 + 1e-9) + 1e-6
    members = members.withColumn("size_class", F.when(F.col("whole") > 1, F.floor(F.log("volume") / step)).otherwise(0))
    members = materialize(members.drop("whole"))
    counts = materialize(members.groupBy("component", "size_class").agg(sides.alias("sides")))
    for name, shift in (("smaller", 1), ("larger", -1)):
        near = counts.select("component", (F.col("size_class") + shift).alias("size_class"), F.col("sides").alias(name))
        members = members.join(near.hint("merge"), ["component", "size_class"], "left")
    members = members.join(counts.hint("merge"), ["component", "size_class"]).fillna(0, ["smaller", "larger"])

    def places(size_class: Column, n: str) -> Column:
        """One number for each of the ``n`` sides of a size."""
        return F.transform(F.slice(F.sequence(F.lit(0), F.col(n)), F.lit(1), F.col(n).cast("int")), lambda side: size_class * (1 << 32) + side)

    own = F.col("size_class")
    members = members.withColumn("side", own * (1 << 32) + F.pmod(F.xxhash64("text_id"), F.col("sides")))
    others = F.concat(places(own - 1, "smaller"), places(own, "sides"), places(own + 1, "larger"))
    members = members.withColumn("other", F.explode(others)).select(
        "component", "text_id", "documents", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")
    )
    members = members.join(shared.drop("probed").hint("merge"), "text_id")
    found = members.groupBy("component", "low", "high").applyInArrow(
        lambda group: _search_group(group, percent), "text_id long, links long, relative long"
    )
    found = materialize(found)

    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    related = connected_components(found, "text_id", "relative").withColumnRenamed("node", "text_id")
    firsts = related.join(texts.hint("merge"), "text_id").groupBy("component").agg(F.min("first").alias("component_id"))
    related = related.join(firsts.hint("merge"), "component").join(links.hint("merge"), "text_id").drop("component")
    texts = texts.drop("volume").join(related.hint("merge"), "text_id", "left")
    return rows.join(texts.hint("merge"), "text_id", "left").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce(F.col("links") + F.col("documents") - 1, F.col("documents") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "first", "key").alias("component_id"),
    )
