"""Vector codes, hard negatives and window packing against plain computations."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as FileTokenizer

from trademill.llm import hard_negatives, jobs
from trademill.llm.fixed_point import fixed_point
from trademill.llm.hard_negatives import SignCodes, mine_negatives, rotation
from trademill.llm.vector_codes import EntryLists, encode_vectors, learn_codebooks
from trademill.llm.window_packing import Piece, WindowPacker, WordTokenizer, pack_windows, read_word_merges

EMBEDDINGS = "vec_id long, embedding array<float>, label int, key string, code int, vector string"


@pytest.fixture(scope="module")
def embeddings(spark):
    """Clustered vectors with ties; the rows without a usable vector come last."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 16))
    vectors = centers[rng.integers(0, 6, 400)] + 0.4 * rng.normal(size=(400, 16))
    vectors[200:230] = vectors[200]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 3) if i % 11 else None, "k", 1, "v") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] + [1.0] * 15, [float("nan")] * 16, [float("-inf")] * 16, [3e38] * 16]
    return spark.createDataFrame(rows + [(900 + i, v, 1, "k", 1, "v") for i, v in enumerate(odd)], EMBEDDINGS).repartition(5)


def whole(df, factor):
    rows = sorted((r.vec_id, r.label, r.embedding) for r in df.where("vec_id < 900").collect())
    return [r[0] for r in rows], [r[1] for r in rows], np.floor(np.array([r[2] for r in rows], float) * factor).astype(np.int64)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(0, 2**32 - 1))
def test_search_finds_the_first_nearest_entry(entries, seed):
    rng = np.random.default_rng(seed)
    codebooks, points = rng.integers(-3, 4, (3, entries, 2)), rng.integers(-4, 5, (50, 3, 2))
    found, apart = EntryLists(codebooks).nearest(points)
    distances = np.square(points[:, :, None] - codebooks).sum(axis=3)
    assert (found == distances.argmin(axis=2)).all() and (apart == distances.min(axis=2)).all()


def test_vector_codes(spark, embeddings, tmp_path):
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    ids, labels, vectors = whole(embeddings, 4096)
    vectors = vectors.reshape(len(ids), 8, 2)
    books = vectors[:16].transpose(1, 0, 2).copy()
    distances = lambda: np.square(vectors[:, :, None] - books).sum(axis=3)
    for _ in range(6):
        nearest = distances().argmin(axis=2)
        for part in range(8):
            for entry in set(nearest[:, part]):
                own = vectors[nearest[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    errors = distances().min(axis=2).sum(axis=1)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = {
        i: ("".join(f"{e:02x}" for e in code), error, sum(e for e, other in zip(errors, labels) if other == label), digest)
        for i, label, code, error in zip(ids, labels, distances().argmin(axis=2), errors)
    }
    assert {r.vec_id: tuple(r)[1:] for r in jobs.vector_codes(spark, str(tmp_path)).collect()} == want


def test_codes_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1, 2, 3]), (1, [1, 2, 3]), (None, [4, 4, 4])], "vec_id long, vector array<int>")
    coded = encode_vectors(rows, learn_codebooks(rows, parts=2), key="vec_id").collect()
    assert len(coded) == 3 and all(r.error == 0 for r in coded)
    none = rows.limit(0)
    assert encode_vectors(none, learn_codebooks(none)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 90), st.integers(0, 2**32 - 1), st.sampled_from([1, 300, 10**7]))
def test_intervals_hold_the_products(size, seed, largest):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-largest, largest + 1, (40, size))
    vectors[0], vectors[1] = 0, vectors[2]
    turn = rotation(size)
    for anchor in (vectors[0], vectors[1], -vectors[2], rng.integers(-largest, largest + 1, size)):
        low, high = SignCodes.of(vectors.astype(float), turn).intervals(anchor.astype(float), turn)
        assert (low <= vectors @ anchor).all() and (vectors @ anchor <= high).all()


def test_hard_negatives(spark, embeddings, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)  # several blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    ids, labels, vectors = whole(embeddings, 256)
    scores, want = vectors @ vectors.T, set()
    for a in (i for i in ids if i % 10 == 0 and labels[i] is not None):
        order = sorted((i for i in ids if i != a and labels[i] is not None), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]]
            want |= {(a, p, rank, i, scores[a, p], scores[a, i]) for rank, i in enumerate(fit[:5], 1)}
    usable = fixed_point(embeddings.selectExpr("struct(vec_id, label) AS row", "embedding"), 256, key="row").select("row.*", "vector")
    copies = usable.union(usable.where("vec_id % 9 = 0")).union(usable.selectExpr("CAST(NULL AS long)", "label", "vector"))
    got = mine_negatives(copies, "vec_id % 10 = 0").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert mine_negatives(usable.limit(0), "true").count() == mine_negatives(usable, "false").count() == 0


@given(st.integers(2, 24).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_windows_keep_the_sum_of_squares_least(case):
    capacity, lengths = case
    packer, levels, windows = WindowPacker(capacity), [], []
    squares = lambda of: sum(of.count(h) ** 2 for h in set(of) if h < capacity)
    for number, length in enumerate(lengths):
        ids = np.arange(length, dtype="<u4")
        least = min(squares([*levels, length]), *(squares([*levels[:i], h + length, *levels[i + 1 :]]) for i, h in enumerate(levels) if h + length <= capacity), 10**9)
        windows += packer.add(Piece(number, 0, length, ids))
        levels = [h for h, n in enumerate(packer.levels) for _ in range(n)]
        assert squares(levels) == least
    windows += packer.close()
    pieces = sorted((p.key, p.start, p.ids.tolist()) for w in windows for p in w)
    assert [(n, i) for n, _, ids in pieces for i in ids] == [(n, i) for n, length in enumerate(lengths) for i in range(length)]
    assert all(n == capacity or n & (n - 1) == 0 for n in (sum(len(p.ids) for p in w) for w in windows))


def test_words_read_as_the_vocabulary_file_says(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    plain, words = FileTokenizer.from_file(path), WordTokenizer(read_word_merges(path))
    # Made up: control strings of the vocabulary, odd white space, letters that change in lower case.
    odd = [*" \n\t\r\x0b\x1c\x85\xa0　'abABzsSTßẞΣςİı́é\x00", "漢", "🙂", "²", "ﬁ", "'LL", "<|endoftext|>", "<|", "don't", "unseenlongword" * 5]
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(odd, rng.integers(0, 12)))
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_windows_hold_every_document(spark, documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    plain, merges = FileTokenizer.from_file(path), read_word_merges(path)
    packed = pack_windows(documents.where("doc_id <> 104"), merges, end_id=1, capacity=64).collect()
    whole = {r.doc_id: np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in documents.collect()}
    read, windows = {}, {}
    for r in sorted(packed, key=lambda r: r.start):
        assert r.doc_tokens == len(whole[r.doc_id]) and r.length * 4 == len(r.ids)
        read[r.doc_id] = read.get(r.doc_id, b"") + r.ids
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert read == {i: ids.tobytes() for i, ids in whole.items() if i != 104 and i is not None}
    for spans in windows.values():
        ends = np.cumsum([length for _, length in sorted(spans)]).tolist()
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and (ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0)
    assert pack_windows(nothing, merges, end_id=1).count() == 0


def test_packed_windows_job(spark, documents, tmp_path, tokenizers):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [r for r in jobs.packed_windows(spark, str(tmp_path)).collect() if r.doc_id == 101]
    assert [(r.start, r.length, r.doc_tokens, r.ids_crc32) for r in rows] == [(0, 1, 1, zlib.crc32(b"\1\0\0\0"))]
