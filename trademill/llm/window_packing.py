"""Packing of documents into windows as they come, by the sum of squares.

``levels[h]`` counts the open windows that hold ``h`` tokens. Each document goes to the level where the
sum of the squared counts grows least: that spreads the levels, so that whatever comes next finds a
window that it fills. Every task packs its own documents in one pass, without a shuffle. Windows that
are still open at its end are joined and cut anew, so that none needs padding.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.word_pieces import byte_letters
from trademill.llm.workers import kept, keyed

OPEN = 2048  #: windows that may be open at once in a task
MEMO = 250_000  #: words, of less than 40 characters each, whose ids are remembered
SLICE = 1 << 20  #: characters of a text that are split into words at once
OUT = 1 << 22  #: bytes of ids in one batch of results
_GAP = re.compile("[ \n]")
_CAPITAL = re.compile("[A-Z]")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class Piece(NamedTuple):
    """Ids number ``start`` to ``start + len(ids)`` of a document that has ``total``."""

    key: object
    start: int
    total: int
    ids: np.ndarray


class WindowPacker:
    """Open windows by fill level; windows come out once they are full, or all of them in the end."""

    def __init__(self, capacity: int, most_open: int = OPEN) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def level_for(self, length: int) -> int:
        """The level whose window should take ``length`` more tokens; 0 is a new window, ties go to the fullest."""
        before, after = self.levels[: self.capacity - length + 1], self.levels[length:]
        growth = 2 * (after - before) + 2  # one window less at a level, one more at another
        growth[-1] -= 2 * after[-1] + 1  # full windows don't count
        growth[0] += 2 * before[0] - 1  # a new window leaves no level
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(growth[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece of at most the capacity."""
        level = self.level_for(len(piece.ids))
        window = self.windows[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
            return
        self.windows[level].append(window)
        self.levels[level] += 1
        if self.levels.sum() > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Give out all open windows. Those that hold a power of two stay; the others are joined and cut into
        full ones, and what is left into powers of two."""
        loose: list[Piece] = []
        for level in range(self.capacity - 1, 0, -1):
            if level & (level - 1):
                loose += [piece for window in self.windows[level] for piece in window]
            else:
                yield from self.windows[level]
            self.windows[level] = []
        self.levels[:] = 0
        left, window = sum(len(p.ids) for p in loose), []
        room = size = self._next_size(left)
        for piece in loose:
            while len(piece.ids):
                ids, rest = piece.ids[:room], piece.ids[room:]
                window.append(piece._replace(ids=ids))
                piece = piece._replace(start=piece.start + len(ids), ids=rest)
                room -= len(ids)
                if not room:
                    yield window
                    left, window = left - size, []
                    room = size = self._next_size(left)

    def _next_size(self, left: int) -> int:
        return self.capacity if left >= self.capacity else 1 << left.bit_length() - 1 if left else 0


class WordMerges(NamedTuple):
    """Token ids by byte string, which rank the merges, too, and ids of strings that are tokens wherever they stand."""

    merges: dict[bytes, int]
    added: dict[str, int]


def read_word_merges(path: str) -> WordMerges:
    """A byte-level ``tokenizer.json`` that reads text in lower case, drops white space and marks the ends of words.

    In the result a capital A marks the end of a word, as no other capital is left in such a text.
    """
    import json

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    end, letters, merges = content["model"]["end_of_word_suffix"], byte_letters(), {}
    for token, number in content["model"]["vocab"].items():
        if token not in added and not _CAPITAL.search(token.removesuffix(end)):
            merges[bytes(letters[c] for c in token.removesuffix(end)) + b"A" * token.endswith(end)] = number
    merges[b"A"] = content["model"]["vocab"]["A"]  # never left over: every letter has a token at a word's end
    return WordMerges(merges, added)


class WordTokenizer:
    """Ids of whole texts as little-endian 32-bit numbers; remembers those of words between spaces."""

    def __init__(self, words: WordMerges) -> None:
        from tiktoken import Encoding

        self._encode = Encoding("words", pat_str="[^A]+A", mergeable_ranks=words.merges, special_tokens={}).encode_ordinary
        self._ends = np.zeros(max(words.merges.values()) + 1, bool)
        self._ends[[i for token, i in words.merges.items() if token.endswith(b"A")]] = True
        self._added = {a: np.array([i], "<u4").tobytes() for a, i in words.added.items()}
        self._apart = re.compile(f"({'|'.join(map(re.escape, words.added))})" if words.added else "(?!)")
        self._known: dict[str, bytes] = {}

    def _read(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all found in one search."""
        plain = unicodedata.normalize("NFC", " ".join(words)).replace("Σ", "σ").lower()
        pieces = [_PIECES.findall(word) for word in plain.split(" ")]
        ids = np.array(self._encode("".join([p + "A" for word in pieces for p in word])), "<u4")
        stops = np.append(0, np.flatnonzero(self._ends[ids]) + 1)[np.cumsum([0, *map(len, pieces)])] * 4
        found, stops = ids.tobytes(), stops.tolist()
        return [found[a:b] for a, b in zip(stops, stops[1:])]

    def _ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self._known) >= MEMO:
            self._known.clear()
        unseen = list(set(words).difference(self._known))
        self._known.update(zip(unseen, self._read(unseen)))
        if self._apart.search(text):  # strings that are tokens of their own
            for word in filter(self._apart.search, unseen):
                self._known[word] = b"".join([self._added.get(part) or self._read([part])[0] for part in self._apart.split(word)])
        ids = b"".join(map(self._known.__getitem__, words))
        for word in unseen:
            if len(word) > 40:
                del self._known[word]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; a long one is read slice by slice, cut at spaces."""
        found, start = [], 0
        while start < len(text):
            gap = _GAP.search(text, start + SLICE)
            stop = gap.end() if gap else len(text)
            found.append(self._ids(text[start:stop]))
            start = stop
        return np.frombuffer(b"".join(found), "<u4")


def pack_windows(
    df: DataFrame, merges: WordMerges, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every whole text, add ``end_id``, and place all ids in windows of at most ``capacity``.

    Returns a row per piece: the key, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens`` (all ids of the document), ``ids`` (little-endian 32-bit binary), ``sequence_id`` and
    ``offset``. A document longer than a window fills whole ones first; only its rest is placed with others.
    Windows are full or hold a power of two. A NULL or empty text is ``end_id`` alone. Repeated rows are
    packed each by itself.

    Tasks take rows in the order in which they read them: write the result down before using it twice if
    ``df`` comes out of a shuffle.
    """
    shared, name = df.sparkSession.sparkContext.broadcast(merges), f"words {uuid4()}"  # the size of the file

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(name, lambda: WordTokenizer(shared.value))
        packer, kind = WindowPacker(capacity), None
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0

        def windows() -> Iterator[list[Piece]]:
            nonlocal kind
            for batch in batches:
                kind = batch["key"].type
                for key, text in zip(batch["key"], batch["text"]):
                    ids = np.append(words.encode(text.as_py() or ""), np.uint32(end_id))
                    document = Piece(key.as_py(), 0, len(ids), ids)
                    whole = len(ids) - len(ids) % capacity
                    for start in range(0, whole, capacity):
                        yield [document._replace(start=start, ids=ids[start : start + capacity])]
                    if whole < len(ids):
                        yield from packer.add(document._replace(start=whole, ids=ids[whole:].copy()))
            yield from packer.close()

        def flush() -> pa.RecordBatch:
            keys, *columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            names = ["key", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), *map(pa.array, columns, kinds)], names)

        for window in windows():
            offset = 0
            for p in window:
                rows.append((p.key, p.start, len(p.ids), p.total, p.ids.tobytes(), sequence, offset))
                offset += len(p.ids)
            sequence, held = sequence + 1, held + 4 * offset
            if held >= OUT:
                yield flush()
                rows, held = [], 0
        if rows:
            yield flush()

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = keyed(rows, "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")
    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)
