"""Language, token counts, fingerprints and piece encoding against plain versions of themselves."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from trademill.llm.fingerprints import fingerprint_texts, phrase_ends
from trademill.llm.jobs import encoded_documents
from trademill.llm.language import identify_languages, learn_languages
from trademill.llm.sentence_pieces import PieceModel, decode_texts, encode_stream, encode_texts, read_piece_model, with_endings
from trademill.llm.word_pieces import PieceCounter, count_tokens, read_vocabulary


def texts_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


def test_languages_of_held_out_documents(documents, nothing):
    model = learn_languages(documents.where("doc_id < 40"), clusters=2)
    rows = identify_languages(documents, model).collect()
    assert len(rows) == documents.count()
    found = {r.doc_id: r for r in rows}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in range(60))
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (100, 101, 102))
    assert all(0 <= r.score <= 1 for r in rows) and found[105].rejected
    assert identify_languages(nothing, model).count() == 0
    untaught = identify_languages(documents, learn_languages(nothing)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in untaught] == ["und"]


def longest_matches(word: bytes, pieces: set[bytes]) -> int:
    count = at = 0
    while at < len(word):
        at = next(e for e in range(len(word), at, -1) if word[at:e] in pieces or e == at + 1)
        count += 1
    return count


@given(st.lists(st.binary(min_size=1, max_size=5), max_size=20), st.binary(max_size=30))
def test_counter_equals_repeated_longest_matches(pieces, word):
    assert PieceCounter(pieces).count(word) == longest_matches(word, set(pieces))


@given(st.lists(st.text("ab", min_size=1, max_size=5), max_size=12), st.text("ab", max_size=40))
def test_counter_on_overlapping_pieces(pieces, word):
    pieces = [p.encode() for p in pieces]
    assert PieceCounter(pieces).count(word.encode()) == longest_matches(word.encode(), set(pieces))


def test_token_counts(documents, nothing, tokenizers):
    vocabulary = read_vocabulary(os.path.join(tokenizers, "byte_bpe_50k.json"))
    got = sorted((r.doc_id or -1, r.n_tokens) for r in count_tokens(documents, vocabulary).collect())
    pieces = set(vocabulary)
    want = [(i or -1, sum(longest_matches(b" " + w.encode(), pieces) for w in t.split())) for i, t in texts_of(documents)]
    assert got == sorted(want)
    assert count_tokens(nothing, vocabulary).count() == 0


@given(st.binary(max_size=200))
def test_phrases_are_new_and_cover_the_text(text):
    ends = [0, *phrase_ends(text)]
    phrases = [text[a:b] for a, b in zip(ends, ends[1:])]
    assert b"".join(phrases) == text and len(set(phrases[:-1])) == len(phrases[:-1])
    assert all(p[:-1] in {b"", *phrases[:i]} for i, p in enumerate(phrases))


def test_fingerprints(spark, documents, nothing):
    made = fingerprint_texts(documents, {"a": "text", "b": "lang"}, {"near": ("a", "a"), "far": ("a", "b")}).collect()
    by_text = {}
    for r, (_, text) in zip(sorted(made, key=lambda r: r.doc_id or -1), sorted(texts_of(documents), key=lambda r: r[0] or -1)):
        by_text.setdefault(text, set()).add(r.a)
        assert r.near == 1 and 0 <= r.far <= 1 and (text or r.a == "")
    assert all(len(prints) == 1 for prints in by_text.values())
    words = np.random.default_rng(0).integers(0, 400, 4000).astype(str)
    one, edited, other = " ".join(words[:2000]), " ".join([*words[:1500], *words[3000:3500]]), " ".join(words[2000:])
    row = spark.createDataFrame([(1, one, edited, other)], "doc_id long, x string, y string, z string")
    likeness = fingerprint_texts(row, {"x": "x", "y": "y", "z": "z"}, {"xy": ("x", "y"), "xz": ("x", "z")}).first()
    assert likeness.xy > likeness.xz
    assert fingerprint_texts(nothing, {"a": "text"}).count() == 0


def best_score(text: str, scores: dict[str, float]) -> float:
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[end - 1] - 20]
        ways += [best[b] + scores[text[b:end]] for b in range(end) if text[b:end] in scores]
        best.append(max(ways))
    return best[-1]


@given(st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(-9, 0), max_size=12), st.text("abcd", max_size=60))
def test_stream_finds_the_best_split(scores, text):
    ids = {piece: 256 + i for i, piece in enumerate(scores)}
    model = PieceModel(ids, with_endings(scores), list(range(256)), max(map(len, ids), default=1), -20)
    pieces = {i: p for p, i in ids.items()}
    found = list(encode_stream(text, model))
    assert "".join(pieces[i] if i > 255 else chr(i) for i in found) == text
    assert sum(scores[pieces[i]] if i > 255 else -20 for i in found) == best_score(text, scores)


def test_encoding_round_trip(documents, nothing, tokenizers):
    model = read_piece_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    encoded = encode_texts(documents, model)
    back = sorted((r.doc_id or -1, r.text) for r in decode_texts(encoded, model).collect())
    assert back == sorted((i or -1, t) for i, t in texts_of(documents))
    gaps = documents.limit(2).selectExpr("doc_id", "array(NULL, -1, 999999) AS ids")
    assert [r.text for r in decode_texts(gaps, model).collect()] == ["", ""]
    assert [r.text for r in decode_texts(gaps.selectExpr("doc_id", "CAST(NULL AS array<int>) AS ids"), model).collect()] == ["", ""]
    assert encode_texts(nothing, model).count() == 0


def test_encoded_documents_decode_to_their_texts(spark, documents, tokenizers, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = encoded_documents(spark, str(tmp_path), tokenizers).collect()
    want = [(i or -1, hashlib.md5(text.encode()).hexdigest()) for i, text in texts_of(documents)]
    assert sorted((r.doc_id or -1, r.decoded_md5) for r in rows) == sorted(want)
    assert all(bool(r.ids) == (r.doc_id not in (100, 101)) for r in rows)
