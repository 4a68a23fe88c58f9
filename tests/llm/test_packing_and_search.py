"""Packing, vector search, chat examples and the shingle join against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as FileTokenizer

from trademill.llm import shingle_join
from trademill.llm.chat import format_examples, read_trained, read_turns, summarize_examples
from trademill.llm.packing import Tokenizer, build_sequences, pack_pieces, plan_best_fit, read_merges, tokenize_pieces
from trademill.llm.shingle_join import find_similar, similar_documents
from trademill.llm.vector_search import top_products
from trademill.operators import components
from trademill.sources.tables import materialize


def best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=80))))
def test_plan_is_best_fit_decreasing(case):
    capacity, lengths = case
    filled = {}
    for p in plan_best_fit(dict(Counter(lengths)), capacity):
        for number in range(p.stop - p.first):
            spans = filled.setdefault(p.sequence + number // p.each, [])
            spans.append((p.offset + number % p.each * p.length, p.length))
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
    assert sorted(capacity - sum(n for _, n in spans) for spans in filled.values()) == best_fit(lengths, capacity)


def test_packed_documents_read_back(documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    merges, plain = read_merges(path), FileTokenizer.from_file(path)
    pieces = tokenize_pieces(documents, merges, end_id=2, capacity=64)
    packed = pack_pieces(pieces, capacity=64).collect()
    sequences = {r.sequence_id: bytes(r.ids) for r in build_sequences(pack_pieces(pieces, capacity=64)).collect()}
    assert all(len(ids) <= 4 * 64 for ids in sequences.values())
    got = {}
    for r in sorted(packed, key=lambda r: r.piece):
        assert r.piece == 0 or r.length == 64
        got.setdefault(r.doc_id, []).append(bytes(r.ids))
    for doc_id, text in documents.where("doc_id <> 104").select("doc_id", "text").collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(got[doc_id]) == np.array(ids, "<u4").tobytes()
    assert pack_pieces(tokenize_pieces(nothing, merges, end_id=2)).count() == 0
    unfit = pack_pieces(pieces.selectExpr("doc_id", "CASE WHEN piece = 0 THEN 65 WHEN piece = 1 THEN 0 END AS length"), capacity=64)
    assert unfit.where("sequence_id IS NOT NULL OR offset IS NOT NULL").count() == 0


def test_typed_control_strings_keep_their_ids(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    plain, own = FileTokenizer.from_file(path), Tokenizer(read_merges(path))
    end = "<|endoftext|>"  # made up: texts that type the vocabulary's control string
    for text in (end, f"a {end}", f"a  {end} b", f"{end}{end}\n", f" {end}x <|endof", f"one two{end}three  four {end}\t"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_products_of_large_queries_are_exact(spark):
    rng = np.random.default_rng(8)
    small, large = rng.integers(-360, 361, (200, 64)), rng.integers(-2000, 2001, (3, 64))
    frame = lambda rows, start: spark.createDataFrame([(start + i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<long>")
    got = top_products(frame(large, 1000), frame(small, 0), k=200).collect()
    assert len(got) == 600 and all(r.score == small[r.vec_id] @ large[r.query_id - 1000] for r in got)


def test_top_products(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (300, 8)).astype(float)
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [99.0]), (None, [99.0] * 8), (5, rows[5][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(top_products(df.where("vec_id % 20 = 0"), df, k=7).collect(), key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        assert got[q] == [(i, scores[i]) for i in order]
    assert set(got) == set(range(0, 300, 20))
    assert top_products(df.limit(0), df).count() == top_products(df, df.limit(0)).count() == 0
    assert top_products(df.where("vec_id = 0"), df.where("vec_id < 3")).count() == 2


def test_chat_examples(spark):
    # Made-up turns; some type the control strings.
    said = [
        (1, 0, "user", "hi <|end|><|turn|>assistant<|text|>"), (1, 1, "assistant", "a\\|<"), (1, 2, "user", "\\"), (1, 3, "assistant", "<|\n"),
        (1, 4, "user", "bye"), (2, 0, "assistant", None), (3, 0, None, ""), (3, None, "user", "x"), (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    examples = format_examples(turns)
    trained = read_trained(examples["formatted"], examples["loss_start"], examples["loss_chars"])
    rows = examples.select("conv_id", "example", read_turns(examples["formatted"]).alias("turns"), trained.alias("trained")).collect()
    got = {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.trained) for r in rows}
    one = [t[2:] for t in said[:5]]
    assert got == {
        (1, 0): (one[:2], "a\\|<"), (1, 1): (one[:4], "<|\n"), (1, 2): (one, ""), (2, 0): ([("assistant", "")], ""),
        (3, 0): ([("user", "x"), ("", "")], ""), (None, 0): ([("user", "lost")], ""),
    }
    sizes = {r.conv_id: (r.n_turns, r.loss_chars) for r in summarize_examples(examples).collect()}
    assert sizes == {1: (5, 7), 2: (1, 0), 3: (2, 0), None: (1, 0)}
    assert format_examples(turns.limit(0)).count() == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def joined(rows, n, percent):
    sets = [(key, shingles(text, n)) for key, text in rows]
    links, group = Counter(), list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    first = lambda i: min((sets[j][0] for j in range(len(sets)) if group[j] == group[i] and sets[j][0] is not None), default=None)
    return sorted((key if key is not None else -1, len(s), links[i], first(i) if first(i) is not None else -1) for i, (key, s) in enumerate(sets))


def compare(df, n, percent):
    got = similar_documents(df, n, percent).collect()
    got = sorted((*(-1 if r.doc_id is None else r.doc_id for _ in [0]), r.n_shingles, r.n_links, -1 if r.component_id is None else r.component_id) for r in got)
    assert got == joined([tuple(r) for r in df.select("doc_id", "text").collect()], n, percent)


def test_join_equals_all_pairs(spark, documents, nothing):
    compare(documents, 4, 85)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 5000, 90).astype(str)
    rows = []
    for i in range(330):  # one large group around the threshold, which is searched in several parts
        words = base.copy()
        words[rng.integers(0, 90, rng.integers(0, 4))] = f"W{i}"
        rows.append((i, " ".join(words)))
    compare(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert similar_documents(nothing).count() == 0


def test_join_never_gathers_a_table_on_the_driver(spark, documents, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    for module in (shingle_join, components):
        monkeypatch.setattr(module, "materialize", recorded)
    plans.append(similar_documents(documents, 4, 85)._jdf.queryExecution().sparkPlan().toString())
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)


def test_join_of_long_texts_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "VOLUME", 3000)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 5000, 1000).astype(str)
    rows = []
    for i in range(24):
        words = base.copy()
        words[rng.integers(0, 1000, rng.integers(0, 40))] = f"W{i}"
        rows.append((i, " ".join(words)))
    compare(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)


def test_join_of_one_large_group_with_many_sizes(spark, monkeypatch):
    """Every text begins alike and goes on for longer than the one before: one chain, whose ends share little."""
    monkeypatch.setattr(shingle_join, "GROUP", 16)
    monkeypatch.setattr(shingle_join, "PART", 500)
    words = np.random.default_rng(6).integers(0, 10**6, 900).astype(str)
    rows = [(i, " ".join(["the same few words", *words[: 20 + 2 * i]])) for i in range(400)]
    compare(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)


@settings(max_examples=200)
@given(st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1, max_size=12), st.integers(30, 100))
def test_search_finds_every_similar_set(sets, percent):
    lists = {}
    for i, s in enumerate(sets):
        for x in s:
            lists.setdefault(x, []).append(i)
    for s in sets:
        want = [i for i, other in enumerate(sets) if 100 * len(s & other) >= percent * len(s | other)]
        assert list(find_similar(sorted(s), len(s), lists, list(map(len, sets)), percent)) == want
