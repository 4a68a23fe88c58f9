"""Texts that are read in several sections give what they give in one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trademill.llm import quality, textblocks
from trademill.llm.shingle_join import shingle_sets
from trademill.llm.textblocks import PLAIN_WORDS, SpanHasher, text_blocks, token_spans


def test_hashes_do_not_depend_on_sections(monkeypatch):
    text = " ".join(np.random.default_rng(1).integers(0, 10**6, 5000).astype(str)) + " " + "long" * 3000
    (block,) = text_blocks(pa.array([text]))
    starts, ends, _ = token_spans(block, PLAIN_WORDS)
    whole, sets = SpanHasher(block.data)(starts, ends), shingle_sets(block, 4)
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", 100)
    assert (SpanHasher(block.data)(starts, ends) == whole).all() and (shingle_sets(block, 4)[0] == sets[0]).all()
    alone = [SpanHasher(block.data[a:b])(np.array([0]), np.array([b - a]))[0] for a, b in zip(starts[-5:], ends[-5:])]
    assert alone == whole[-5:].tolist()


def test_word_vectors_do_not_depend_on_stretches(monkeypatch):
    words = np.random.default_rng(2).integers(0, 300, 2000).astype(str)
    texts = pa.array([" ".join(words), None, "one", "", " ".join(words[:99]), "a b"])
    vectors = np.random.default_rng(3).normal(size=(quality.WORDS, quality.DIMENSIONS)).astype(np.float32)

    def both():
        (shares,) = quality._contexts(iter([pa.record_batch([texts], ["text"])]))
        return shares["total"].to_pylist(), np.concatenate([quality.pool(b, vectors) for b in text_blocks(texts)])

    contexts, pooled = both()
    monkeypatch.setattr(quality, "STRETCH", 7)
    again, in_stretches = both()
    assert again == contexts and np.allclose(in_stretches, pooled, atol=1e-5)
