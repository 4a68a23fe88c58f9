"""Encoding into scored vocabulary pieces and decoding back, by a streaming Viterbi search.

The best split of a text is the one whose pieces have the largest sum of scores. The search reads
the text once and looks back no farther than the longest piece. As soon as every surviving path
runs through one boundary, the pieces before it are settled and leave memory, so the state stays
bounded however long the text is.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.workers import kept, keyed

SPACE = "▁"
MEMO_RUNS = 300_000
#: A run of spaces and the characters up to the next space: no piece reaches across its end.
_RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel(NamedTuple):
    """Ids by piece, scores by ending, and the ids of the 256 single bytes that spell what the vocabulary lacks.

    ``scores`` has every ending of every piece; those that are no pieces themselves have no score.
    """

    ids: dict[str, int]
    scores: dict[str, float | None]
    bytes_: list[int]
    longest: int
    byte_score: float


def with_endings(scores: dict[str, float]) -> dict[str, float | None]:
    """``scores`` and None for all other endings, so that a backward search knows when to stop."""
    return {piece[at:]: None for piece in scores for at in range(1, len(piece))} | scores


def read_piece_model(path: str) -> PieceModel:
    """Read a ``.model`` file with byte pieces. No piece may hold a space after another character."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    ids, scores = {}, {}
    bytes_ = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for i in range(file.get_piece_size()):
        if not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i) or file.is_byte(i)):
            ids[file.id_to_piece(i)], scores[file.id_to_piece(i)] = i, file.get_score(i)
    if any(SPACE in piece.lstrip(SPACE) for piece in ids):
        raise ValueError("a piece of this model spans words")
    # A byte costs more than any real piece; scores of a billion and beyond mark pieces of spaces only.
    worst = min((s for s in scores.values() if s > -1e8), default=0.0)
    scores = {p: s if s > -1e8 else worst for p, s in scores.items()}
    return PieceModel(ids, with_endings(scores), bytes_, max(map(len, ids), default=1), 2 * worst - 1)


def encode_stream(characters: Iterator[str] | str, model: PieceModel) -> Iterator[int]:
    """Ids of the best split, given out as soon as they are settled. Ties go to the longer last piece."""
    longest, scores, ids = model.longest, model.scores, model.ids
    window = ""  # characters since the last settled boundary
    best, back = [0.0], [0]  # for each boundary in the window: the best score, and where its last piece starts
    for character in characters:
        window += character
        end = len(window)
        start = end - 1
        if (score := scores.get(character)) is None:
            score = model.byte_score * len(character.encode())
        top = best[start] + score
        for begin in range(end - 2, -1, -1):
            score = scores.get(window[begin:end], False)
            if score is False:  # no piece ends like this
                break
            if score is not None and (total := best[begin] + score) >= top:
                top, start = total, begin
        best.append(top)
        back.append(start)
        if end >= 2 * longest and end % longest == 0:
            settled = _meeting(back, range(end - longest + 1, end + 1))
            if settled:
                yield from _pieces(window, back, settled, ids, model.bytes_)
                window = window[settled:]
                best = [b - best[settled] for b in best[settled:]]
                back = [max(b - settled, 0) for b in back[settled:]]
    yield from _pieces(window, back, len(window), ids, model.bytes_)


def _meeting(back: list[int], heads: range) -> int:
    """The last boundary that the paths to all ``heads`` share."""
    paths = set(heads)
    while len(paths) > 1:
        last = max(paths)
        paths.remove(last)
        paths.add(back[last])
    return paths.pop()


def _pieces(window: str, back: list[int], end: int, ids: dict[str, int], bytes_: list[int]) -> list[int]:
    found: list[int] = []
    while end:
        piece = window[back[end] : end]
        found += [ids[piece]] if piece in ids else [bytes_[b] for b in reversed(piece.encode())]
        end = back[end]
    return found[::-1]


class Encoder(dict):
    """Encodes texts as little-endian 32-bit ids; remembers those of short runs that it has met."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.foreign = self._packed([model.bytes_[b] for b in SPACE.encode()])

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return array("i", ids).tobytes()

    def __missing__(self, run: str) -> bytes:
        ids = self._packed(encode_stream(run, self.model))
        if len(run) < 40:
            if len(self) >= MEMO_RUNS:
                self.clear()
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` with a space in front; its own U+2581 signs are spelled as bytes."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE not in text:
            return b"".join([self[run] for run in _RUNS.findall(marked)])
        parts = text.split(SPACE)
        runs = [_RUNS.findall((SPACE if n == 0 else "") + part.replace(" ", SPACE)) for n, part in enumerate(parts)]
        return self.foreign.join(b"".join([self[run] for run in found]) for found in runs)


class Decoder:
    """Turns ids back into the text they were made of."""

    def __init__(self, model: PieceModel) -> None:
        self.pieces = {i: p.replace(SPACE, " ").encode() for p, i in model.ids.items()}
        self.pieces |= {i: bytes([b]) for b, i in enumerate(model.bytes_)}

    def decode(self, ids: list[int]) -> str:
        """The text without the space in front; ids outside the model spell nothing."""
        raw = b"".join([self.pieces.get(i, b"") for i in ids])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(df: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and ``ids``, an array of the whole text's piece ids (empty for NULL)."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # the size of the vocabulary file
    name = f"sentence pieces {uuid4()}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(name, lambda: Encoder(shared.value))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                encoded = [encoder.encode(t.as_py() or "") for t in part["text"]]
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))
                yield pa.RecordBatch.from_arrays([part["key"], ids], ["key", "ids"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, keyed(rows, "ids array<int>")).withColumnRenamed("key", key)


def decode_texts(df: DataFrame, model: PieceModel, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per input row: the key and ``text``, the text that ``ids`` spell (empty for NULL)."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # the size of the vocabulary file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                lists = [i.values.to_numpy(zero_copy_only=False).tolist() if i.is_valid else [] for i in part["ids"]]
                texts = pa.array([decoder.decode(ids) for ids in lists], pa.string())
                yield pa.RecordBatch.from_arrays([part["key"], texts], ["key", "text"])

    rows = df.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, keyed(rows, "text string")).withColumnRenamed("key", key)
