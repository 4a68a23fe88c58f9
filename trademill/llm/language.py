"""Language identification by nearest centroid.

A text is a normalized TF-IDF vector over hashed byte trigrams. Each language has several
centroids, found by clustering its example vectors on the sphere, so that registers or genres of
one language needn't share one mean. A text gets the language of the centroid with the largest
cosine; one that is farther from it than the language's own examples were is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.gathering import SLOT_SCHEMA, sample_per_class, slots, sum_slots
from trademill.llm.textblocks import LOWER, TextBlock, rows_of, text_blocks
from trademill.llm.workers import keyed

UNDETERMINED = "und"
BUCKETS = 4096
#: Lower case for A-Z, and one space for every ASCII sign and digit: only letters tell languages apart.
LETTERS = np.array([LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


class LanguageModel(NamedTuple):
    """``centroids`` has a unit row for each cluster; ``langs`` and ``floors`` (least accepted cosine) go with them."""

    idf: np.ndarray
    langs: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def _counts(block: TextBlock) -> np.ndarray:
    """Trigram counts, a row per text."""
    size = np.maximum(np.diff(block.bounds) - 2, 0)
    b = LETTERS[block.data].astype(np.uint32)
    if len(b) < 3:
        return np.zeros((block.rows, BUCKETS), np.float32)
    b[1:][(b[:-1] == 0xC3) & (b[1:] < 0x9F)] += 32  # accented Latin capitals
    grams = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    starts = np.repeat(block.bounds[:-1], size)
    within = np.arange(len(starts)) - np.repeat(np.cumsum(size) - size, size)
    rows = rows_of(np.concatenate([[0], np.cumsum(size)]))
    at = starts + within
    told = (b[at + 1] != 32) | (b[at] != 32)  # not a gap between words
    cells = np.bincount((rows * BUCKETS + grams[at])[told], minlength=block.rows * BUCKETS)
    return cells.reshape(block.rows, BUCKETS).astype(np.float32)


def _vectors(block: TextBlock, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(_counts(block)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS + 1)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            total[:-1] += (_counts(block) > 0).sum(axis=0)
            total[-1] += block.rows
    yield slots(total, 16)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out seeds: unit centroids, and each vector's cosine with its own."""
    seeds = [vectors.mean(axis=0)]
    while len(seeds) < min(k, len(vectors)) + 1:
        seeds.append(vectors[np.argmin((vectors @ np.array(seeds).T).max(axis=1))])
    centroids = np.array(seeds[1:])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, vectors @ centroids.T


def learn_languages(
    examples: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 500,
    clusters: int = 4,
    kept: float = 0.995,
) -> LanguageModel:
    """Learn from rows with a language: frequencies over all of them, centroids from a bounded sample.

    ``per_language`` bounds the clustered examples of each language, ``clusters`` its centroids;
    ``kept`` is the share of a cluster's examples that its least accepted cosine lets through. Rows
    with a NULL language or without text teach nothing.
    """
    examples = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    total = sum_slots(examples.select("text").mapInArrow(_document_frequencies, SLOT_SCHEMA), BUCKETS + 1)
    idf = np.log((total[-1] + 1) / (total[:-1] + 1)).astype(np.float32) + np.float32(0.05)

    def centroids_of(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_vectors(b, idf) for b in text_blocks(pa.array(rows["text"], pa.large_string()))])
        found, cosines = _cluster(vectors, clusters)
        own, best = cosines.argmax(axis=1), cosines.max(axis=1)
        floors = [float(np.quantile(best[own == c], 1 - kept)) if (own == c).any() else 1.0 for c in range(len(found))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(found.astype(float)), "floor": floors})

    sample = sample_per_class(examples, "lang", F.col("key"), per_language)
    learned = sample.groupBy("lang").applyInPandas(centroids_of, "lang string, centroid array<double>, floor double").collect()
    learned.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(
        idf,
        [r["lang"] for r in learned],
        np.array([r["centroid"] for r in learned], np.float32).reshape(-1, BUCKETS),
        np.array([r["floor"] for r in learned]),
    )


def identify_languages(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A NULL text, one without a letter, and any text under a model that learned nothing get ``und``,
    score 0 and ``rejected``. Letters too short for a trigram get the first language with score 0.
    Ties go to the language that sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # languages x clusters x BUCKETS numbers

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            langs, scores, rejected = [], [], []
            for block in text_blocks(batch["text"]):
                if not model.langs:
                    langs += [UNDETERMINED] * block.rows
                    scores.append(np.zeros(block.rows))
                    rejected.append(np.ones(block.rows, bool))
                    continue
                cosines = _vectors(block, model.idf) @ model.centroids.T
                best = cosines.argmax(axis=1)
                score = cosines[np.arange(block.rows), best]
                langs += [model.langs[i] for i in best]
                scores.append(score)
                rejected.append(score < model.floors[best])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["letters"], pa.array(langs, pa.string()),
                 pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()),
                 pa.array(np.concatenate([np.zeros(0, bool), *rejected]), pa.bool_())],
                ["key", "letters", "lang_pred", "score", "rejected"],
            )

    rows = df.select(
        F.col(key).alias("key"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"), F.col(text).alias("text")
    )
    found = rows.mapInArrow(predict, keyed(rows, "letters boolean, lang_pred string, score double, rejected boolean"))
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).otherwise(0.0).alias("score"),
        (~F.col("letters") | F.col("rejected")).alias("rejected"),
    )
