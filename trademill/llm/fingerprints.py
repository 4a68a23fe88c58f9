"""Compression-like document fingerprints.

A text is parsed into phrases as a Lempel-Ziv compressor would: each phrase is the shortest run
of bytes that isn't in the dictionary yet, and joins it. Texts that compress well together share
phrases. The fingerprint keeps the smallest hashes of the phrase set, from which the share of
common phrases of two texts can be estimated without the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.textblocks import SpanHasher, TextBlock, text_blocks
from trademill.llm.workers import keyed

HASHES = 64


def phrase_ends(text: bytes) -> list[int]:
    """Where the phrases of ``text`` end; the last one may repeat an earlier phrase."""
    dictionary: dict = {}
    node, ends = dictionary, []
    for position, byte in enumerate(text, 1):
        longer = node.get(byte)
        if longer is None:
            node[byte] = {}
            node = dictionary
            ends.append(position)
        else:
            node = longer
    if node is not dictionary:
        ends.append(len(text))
    return ends


def _signatures(block: TextBlock) -> list[bytes]:
    """For each row, its smallest distinct phrase hashes in ascending order, four bytes each."""
    raw = block.data.tobytes()
    hasher, found = SpanHasher(block.data), []
    for start, stop in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
        ends = np.array(phrase_ends(raw[start:stop]), np.int64) + start
        hashes = (hasher(np.concatenate([[start], ends[:-1]]), ends) >> np.uint64(32)) if len(ends) else ends
        hashes = np.unique(hashes.astype(">u4"))[:HASHES]
        found.append(hashes.tobytes())
    return found


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common phrases (Jaccard), 0 to 1; two empty texts are alike."""
    a, b = np.frombuffer(one, ">u4"), np.frombuffer(other, ">u4")
    if one == other:
        return 1.0
    # The smallest hashes of both sets together are a fair sample of the union.
    union = np.union1d(a, b)[:HASHES]
    return float(np.isin(union, np.intersect1d(a, b)).mean())


def fingerprint_texts(
    df: DataFrame, texts: dict[str, str], likenesses: dict[str, tuple[str, str]] | None = None, key: str = "doc_id"
) -> DataFrame:
    """One row per input row: the key, a fingerprint string per text column, and likenesses of chosen pairs.

    ``texts`` maps each fingerprint's name to the column it is made of; ``likenesses`` maps a name to
    two fingerprints to compare. Equal texts have equal fingerprints; NULL counts as empty text, whose
    fingerprint is the empty string. A text that recurs nearby is parsed once.
    """
    likenesses = likenesses or {}
    names = list(texts)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: dict[str, list[bytes]] = {name: [] for name in names}
            seen: dict[str, bytes] = {}
            for first in range(0, batch.num_rows, 256):
                part, fresh = batch.slice(first, 256), {}
                columns = {name: [t or "" for t in part[name].to_pylist()] for name in names}
                for column in columns.values():
                    for text in column:
                        fresh[text] = seen.get(text)
                missing = [text for text, known in fresh.items() if known is None]
                signatures = (s for block in text_blocks(pa.array(missing, pa.large_string())) for s in _signatures(block))
                fresh.update(zip(missing, signatures))
                for name, column in columns.items():
                    made[name] += [fresh[text] for text in column]
                seen = fresh
            pairs = {n: [likeness(x, y) for x, y in zip(made[a], made[b])] for n, (a, b) in likenesses.items()}
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *(pa.array([base64.b64encode(s).decode() for s in made[n]], pa.string()) for n in names),
                 *(pa.array(values, pa.float64()) for values in pairs.values())],
                ["key", *names, *pairs],
            )

    rows = df.select(F.col(key).alias("key"), *(F.col(column).alias(name) for name, column in texts.items()))
    schema = ", ".join([*(f"`{n}` string" for n in names), *(f"`{n}` double" for n in likenesses)])
    return rows.mapInArrow(fingerprint, keyed(rows, schema)).withColumnRenamed("key", key)
