"""A quality classifier over random-indexing word vectors.

Every word has a fixed random index vector with one +1 and one -1. Its word vector is the sum of
the index vectors that stand next to it anywhere in the corpus, so words used alike get like
vectors. A document is the mean of its words' vectors and of the products of neighbours' vectors
(which tell running prose from repetition and lists). A two-layer network scores it, and a
temperature fitted on examples that the network didn't train on calibrates the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.gathering import SLOT_SCHEMA, slots, sum_slots
from trademill.llm.labels import labelled_texts
from trademill.llm.textblocks import LOWER, WORDS_AND_SIGNS, SpanHasher, TextBlock, rows_of, text_blocks, token_spans
from trademill.llm.workers import keyed, texts_by_key, texts_of

WORDS = 1 << 14  #: word buckets
DIMENSIONS = 32
REACH = 2  #: neighbours on each side
STRETCH = 1 << 18  #: words that are pooled at once


class QualityModel(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash and row, and the number of words before each row."""
    starts, ends, before = token_spans(block, WORDS_AND_SIGNS)
    hashes = SpanHasher(LOWER[block.data])(starts, ends)
    return hashes, rows_of(before), before


def _add_contexts(total: np.ndarray, hashes: np.ndarray, rows: np.ndarray, words: int) -> None:
    """Add the index vectors of the first ``words`` words and their next neighbours to each other's word vectors."""
    cell = (hashes % np.uint64(WORDS)).astype(np.int64) * DIMENSIONS
    plus = (hashes >> np.uint64(20)).astype(np.int64) % DIMENSIONS
    minus = (plus + 1 + (hashes >> np.uint64(40)).astype(np.int64) % (DIMENSIONS - 1)) % DIMENSIONS
    near, far = [], []
    for step in range(1, REACH + 1):
        left = np.flatnonzero(rows[step:][:words] == rows[:-step][:words])
        for word, other in ((left, left + step), (left + step, left)):
            near.append(cell[word] + plus[other])
            far.append(cell[word] + minus[other])
    total += np.bincount(np.concatenate(near), minlength=len(total))
    total -= np.bincount(np.concatenate(far), minlength=len(total))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(WORDS * DIMENSIONS)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            hashes, rows, _ = _words(block)
            for start in range(0, len(hashes), STRETCH):  # each with the first neighbours after it
                _add_contexts(total, hashes[start : start + STRETCH + REACH], rows[start : start + STRETCH + REACH], STRETCH)
    yield slots(total, 64)


def learn_word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Unit word vectors by bucket, from the words next to each other in all of ``documents``."""
    shares = documents.select(F.col(text).alias("text")).mapInArrow(_contexts, SLOT_SCHEMA)
    vectors = sum_slots(shares, WORDS * DIMENSIONS).reshape(WORDS, DIMENSIONS)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors -= vectors.mean(axis=0)  # what all words share tells nothing
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """A row of features for each text; texts without words are zeros."""
    hashes, rows, before = _words(block)
    sums = np.zeros((block.rows, 2 * DIMENSIONS), np.float32)
    for start in range(0, len(hashes), STRETCH):  # only a very long text has several
        own = rows[start : start + STRETCH]
        words = vectors[(hashes[start : start + STRETCH + 1] % np.uint64(WORDS)).astype(np.int64)]
        pairs = np.zeros((len(own), DIMENSIONS), np.float32)
        follows = rows[start + 1 : start + STRETCH + 1] == own[: len(words) - 1]
        pairs[: len(follows)] = words[:-1] * words[1:] * follows[:, None]
        firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sums[own[firsts]] += np.concatenate([np.add.reduceat(x, firsts, axis=0) for x in (words[: len(own)], pairs)], axis=1)
    return sums / np.maximum(np.diff(before), 1)[:, None].astype(np.float32)


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> list[np.ndarray]:
    """A two-layer network for 0/1 labels, by Adam on shuffled batches."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1),
    ]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            h, logit = _forward(x[rows], layers)
            error = (_sigmoid(logit) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (h > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    choices = np.geomspace(0.25, 8, 60)
    p = np.clip(_sigmoid(logits[None] / choices[:, None]), 1e-9, 1 - 1e-9)
    return float(choices[np.argmin(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(axis=1))])


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    vectors: np.ndarray | None = None,
    per_class: int = 4000,
) -> QualityModel:
    """Fit on about ``per_class`` labelled documents of each class; a fifth of them only calibrate.

    ``vectors`` are those of :func:`learn_word_vectors` over the whole corpus, or over ``documents``
    if left out. Classes keep their shares in the corpus: the smaller one isn't weighted up, unless the
    bound cuts the larger. Without labelled examples, every score is 0.5.
    """
    vectors = learn_word_vectors(documents, text) if vectors is None else vectors

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = np.concatenate([np.zeros((0, 2 * DIMENSIONS)), *(pool(b, vectors) for b in text_blocks(batch["text"]))])
            yield pa.RecordBatch.from_arrays(
                [batch["key"].cast(pa.string()), batch["label"], pa.array([row.tobytes() for row in pooled], pa.binary())],
                ["key", "label", "features"],
            )

    examples = labelled_texts(documents, labels, label, per_class, key, text)
    examples = examples.mapInArrow(features, "key string, label int, features binary")
    rows = sorted((r["key"], r["label"], bytes(r["features"])) for r in examples.collect())
    x = np.frombuffer(b"".join(r[2] for r in rows)).reshape(-1, 2 * DIMENSIONS)
    y = np.array([r[1] for r in rows], float)
    if not len(x):
        width = 2 * DIMENSIONS
        return QualityModel(vectors, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    held = np.random.default_rng(3).random(len(x)) < 0.2
    held &= len(x) >= 10
    layers = train_network(x[~held], y[~held])
    temperature = fit_temperature(_forward(x[held], layers)[1], y[held]) if held.any() else 1.0
    return QualityModel(vectors, mean, scale, layers, temperature)


def score_quality(df: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and ``score``, the calibrated probability of label 1.

    NULL, empty and blank texts all get the score of a text without words. Very long ones are read whole.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # WORDS x DIMENSIONS numbers and a small network

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for block in text_blocks(texts_of(batch, text)):
                x = (pool(block, model.vectors) - model.mean) / model.scale
                scores.append(_sigmoid(_forward(x, model.layers)[1] / model.temperature))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(np.concatenate(scores), pa.float64())], ["key", "score"])

    rows = texts_by_key(df, key, text)
    return rows.mapInArrow(score, keyed(rows, "score double")).withColumnRenamed("key", key)
