"""Toxicity categories by a chain of linear classifiers.

The categories are kinds of toxic texts, found by grouping the labelled ones by their telling words,
and then toxicity itself. They are predicted one after the other. Each model sees which telling words a text
holds and what the earlier models made of it. For training, those earlier probabilities come from
models fitted on the other folds, so that a later model learns to trust them as far as they hold
on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.labels import labelled_texts
from trademill.llm.textblocks import LETTERS_AND_DIGITS, LOWER, SpanHasher, TextBlock, rows_of, text_blocks, token_spans
from trademill.llm.workers import keyed, texts_by_key, texts_of

BUCKETS = 1 << 20
#: Besides whole words, their beginnings of so many bytes: one entry then covers inflected forms.
STEMS = (4, 5, 6, 7, 8, 9)


class ToxicityModel(NamedTuple):
    """``terms`` are hashed words and stems; ``weights`` has a column per category, then its bias and chain weights."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]


def _terms(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words and the row of each, then the same for their stems of each size."""
    starts, ends, before = token_spans(block, LETTERS_AND_DIGITS)
    hasher, rows = SpanHasher(LOWER[block.data]), rows_of(before)
    yield (hasher(starts, ends) % np.uint64(BUCKETS)).astype(np.int64), rows
    for size in STEMS:
        longer = np.flatnonzero(ends - starts > size)
        yield (hasher(starts[longer], starts[longer] + size) % np.uint64(BUCKETS)).astype(np.int64), rows[longer]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, decay: float = 2e-5, rounds: int = 15) -> np.ndarray:
    """Logistic regression weights, the bias last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights = np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) / len(x) + decay * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + decay * np.eye(x.shape[1], dtype=np.float32)
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1, 5 / max(float(np.abs(step).max()), 1e-9))
        if np.abs(step).max() < 1e-2:
            break
    return weights


def group_rows(x: np.ndarray, groups: int, tries: int = 8, rounds: int = 30) -> np.ndarray:
    """A group from 0 for each row, the largest first, by spherical k-means; the best of several starts.

    Rows of zeros resemble none and go to the largest group. Fewer distinct rows make fewer groups.
    """
    size = np.linalg.norm(x, axis=1)
    rows = x[size > 0] / size[size > 0, None]
    random, best, found = np.random.default_rng(7), -1.0, np.zeros(len(rows), np.int64)
    for _ in range(tries if len(rows) else 0):
        centers = rows[random.integers(len(rows))][None]
        while len(centers) < groups:
            far = np.clip(1 - (rows @ centers.T).max(axis=1), 0, None)
            far[far < 1e-5] = 0
            if not far.any():
                break
            centers = np.vstack([centers, rows[random.choice(len(rows), p=far / far.sum())]])
        for _ in range(rounds):
            group = (rows @ centers.T).argmax(axis=1)
            sums = np.array([rows[group == g].sum(axis=0) for g in range(len(centers))])
            moved = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
            if np.allclose(moved, centers, atol=1e-6):
                break
            centers = moved
        likeness = (rows @ centers.T).max(axis=1).sum()
        if likeness > best + 1e-6:
            best, found = likeness, (rows @ centers.T).argmax(axis=1)
    order = np.argsort(-np.bincount(found, minlength=groups), kind="stable")
    result = np.zeros(len(x), np.int64)
    result[size > 0] = np.argsort(order)[found]
    return result


def train_chain(x: np.ndarray, labels: np.ndarray, folds: int = 4) -> list[np.ndarray]:
    """Weights for each column of ``labels`` in turn; earlier columns' out-of-fold probabilities are features."""
    fold = np.random.default_rng(5).integers(0, folds, len(x))
    chain, models = x, []
    for number, y in enumerate(labels.T, 1):
        unseen = np.zeros(len(x), np.float32)
        for k in range(folds if number < labels.shape[1] else 0):
            inside = fold == k
            if inside.any() and not inside.all():
                w = fit_linear(chain[~inside], y[~inside])
                unseen[inside] = _sigmoid(chain[inside] @ w[:-1] + w[-1])
        models.append(fit_linear(chain, y))
        chain = np.column_stack([chain, unseen])
    return models


def apply_chain(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Probabilities, a column per model."""
    for weights in models:
        x = np.column_stack([x, _sigmoid(x @ weights[:-1] + weights[-1])])
    return x[:, -len(models) :]


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    per_class: int = 3000,
    terms: int = 600,
    kinds: int = 4,
) -> ToxicityModel:
    """Fit on about ``per_class`` labelled documents of each class.

    The last category, ``toxic``, is ``label`` itself. The ones before it, ``kind_1`` (the most frequent)
    to ``kind_<kinds>``, divide the toxic documents by the telling terms that they share, so that each
    belongs to one, whatever its language. ``terms`` bounds the words and stems that the models look at: those with
    the largest difference in log odds between the classes. Without examples of both classes nothing
    is ever called toxic.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for block in text_blocks(batch["text"]):
                pairs = np.unique(np.concatenate([np.unique(rows * BUCKETS + ids) for ids, rows in _terms(block)]))
                cuts = np.searchsorted(pairs, np.arange(block.rows + 1) * BUCKETS)
                ids = (pairs % BUCKETS).astype(np.int32)
                found += [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            columns = [batch["key"].cast(pa.string()), batch["label"], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "terms"])

    examples = labelled_texts(documents, labels, label, per_class, key, text)
    rows = examples.mapInArrow(features, "key string, label int, terms binary").collect()
    rows = sorted((r["key"], r["label"], bytes(r["terms"])) for r in rows)
    held = [np.frombuffer(r[2], np.int32) for r in rows]
    toxic = np.array([r[1] for r in rows], bool)
    names = [*(f"kind_{k + 1}" for k in range(kinds)), "toxic"]
    if toxic.all() or not toxic.any():
        return ToxicityModel(names, np.zeros(0, np.int64), [np.array([0.0] * i + [-30.0]) for i in range(len(names))])
    counts = [np.bincount(np.concatenate([h for h, t in zip(held, toxic) if t == side]), minlength=BUCKETS) for side in (True, False)]
    odds = [np.log((c + 0.5) / (n - c + 0.5)) for c, n in zip(counts, (toxic.sum(), (~toxic).sum()))]
    telling = odds[0] - odds[1]
    chosen = np.sort(np.argsort(-np.abs(telling), kind="stable")[:terms])
    x = np.array([np.isin(chosen, h) for h in held], np.float32)
    y = np.zeros((len(x), kinds + 1), np.float32)
    y[toxic, group_rows(x[toxic] * np.maximum(telling[chosen], 0), kinds)] = 1
    y[:, -1] = toxic
    return ToxicityModel(names, chosen, train_chain(x, y))


def score_toxicity(
    df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """One row per input row: the key, a probability per category, and ``is_toxic``.

    A document is toxic when its ``toxic`` probability reaches ``threshold``. NULL and empty texts hold
    no words and get what the models say of that. Very long texts are read whole.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # as many terms as the model was allowed
    names = model.categories

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        place = np.full(BUCKETS, -1, np.int32)
        place[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            found = [np.zeros((0, len(names)))]
            for block in text_blocks(texts_of(batch, text)):
                x = np.zeros((block.rows, len(model.terms)), np.float32)
                for ids, rows in _terms(block):
                    at = place[ids]
                    x[rows[at >= 0], at[at >= 0]] = 1
                found.append(apply_chain(x, model.weights))
            columns = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([batch["key"], *(pa.array(c, pa.float64()) for c in columns)], ["key", *names])

    rows = texts_by_key(df, key, text)
    schema = keyed(rows, ", ".join(f"{n} double" for n in names))
    return rows.mapInArrow(score, schema).select(F.col("key").alias(key), *names, (F.col("toxic") >= threshold).alias("is_toxic"))
