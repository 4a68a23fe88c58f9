"""The quality and toxicity classifiers on held-out made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

from trademill.llm.quality import learn_quality, score_quality
from trademill.llm.toxicity import group_rows, learn_toxicity, score_toxicity

PROSE = "the river was slow and the boats were waiting under old bridges while people talked about rain".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose is good, one word over and over is bad; every third text of both holds an abusive word, made up for the test."""
    rows, labels = [], []
    for i in range(240):
        words = PROSE[i % 11 :] + PROSE[: i % 13] if i % 4 else [PROSE[i % 9]] * 14
        if i % 3 == 0:
            words = [*words[:5], ("idiot", "trash", "grublings")[i % 9 // 3], *words[5:]]
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(i % 4 > 0), int(i % 3 == 0)))
    labels += [(1, 0, 1), (None, 1, 1), (2, None, None), (2, 1, 0)]  # a contradiction, and gaps
    return (
        spark.createDataFrame(rows, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_quality(labelled, documents, nothing):
    texts, labels = labelled
    model = learn_quality(texts.where("doc_id < 160"), labels)
    scores = {r.doc_id: r.score for r in score_quality(texts, model).collect()}
    assert all((scores[i] > 0.5) == (i % 4 > 0) for i in range(160, 240))
    odd = score_quality(documents, model).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd if r.doc_id in (100, 101, 102)}) == 1
    assert score_quality(nothing, model).count() == 0
    assert {r.score for r in score_quality(texts, learn_quality(nothing, labels.limit(0))).collect()} == {0.5}


def test_toxicity(labelled, documents, nothing):
    texts, labels = labelled
    model = learn_toxicity(texts.where("doc_id < 160"), labels)
    rows = {r.doc_id: r for r in score_toxicity(texts, model).collect()}
    assert all(rows[i].is_toxic == (i % 3 == 0) for i in range(160, 240))
    assert len(score_toxicity(documents, model).collect()) == documents.count()
    assert not any(r.is_toxic for r in score_toxicity(documents, model).collect())
    assert score_toxicity(nothing, model).count() == 0
    untaught = learn_toxicity(nothing, labels.limit(0))
    assert not any(r.is_toxic for r in score_toxicity(texts, untaught).collect())


def test_every_toxic_text_is_of_a_kind(labelled):
    texts, labels = labelled
    model = learn_toxicity(texts.where("doc_id < 160"), labels, kinds=3)
    assert model.categories == ["kind_1", "kind_2", "kind_3", "toxic"]
    rows = {r.doc_id: [r.kind_1 > 0.5, r.kind_2 > 0.5, r.kind_3 > 0.5] for r in score_toxicity(texts, model).collect()}
    assert not any(any(rows[i]) for i in range(160, 240) if i % 3)
    kinds = [{tuple(rows[i]) for i in range(160, 240) if i % 9 == word} for word in (0, 3, 6)]
    assert all(len(kind) == 1 for kind in kinds) and set.union(*kinds) == {(1, 0, 0), (0, 1, 0), (0, 0, 1)}


def test_groups_of_rows():
    x = np.array([[0, 2, 0], [3, 0, 0], [1, 0, 0], [0, 0, 0], [9, 0, 0], [0, 1, 0]], np.float32)
    assert group_rows(x, 4).tolist() == [1, 0, 0, 0, 0, 1]
    assert group_rows(x[3:4], 4).tolist() == [0] and group_rows(x[:0], 4).tolist() == []
