"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie whose nodes carry a failure link and a count. When a node has no child
for the next byte, the greedy match ends somewhere at or above it: ``popped`` says how many
pieces that settles, and ``fail`` names the node that spells the bytes left over. Pieces are
counted without ever being built, and no byte is read twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.workers import kept, keyed

MEMO_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level ``tokenizer.json``; a leading space marks the start of a word."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    return [bytes(letters[c] for c in piece) for piece in pieces if all(c in letters for c in piece)]


class PieceCounter:
    """Counts the pieces of words. Every single byte is a piece, so every word can be split."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        pieces = {p for p in vocabulary if p} | {bytes([b]) for b in range(256)}
        self.children: list[dict[int, int]] = [{}]
        spelled = [b""]
        for piece in sorted(pieces):
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(spelled)
                    self.children.append({})
                    spelled.append(spelled[node] + bytes([byte]))
                node = self.children[node][byte]
        self.fail = [0] * len(spelled)
        self.popped = [0] * len(spelled)
        self.rest = [0] * len(spelled)
        level = [(0, byte, child) for byte, child in self.children[0].items()]
        while level:
            below = []
            for parent, byte, node in level:
                if spelled[node] in pieces:
                    self.popped[node] = 1
                else:
                    count, at = self.popped[parent], self.fail[parent]
                    while byte not in self.children[at]:
                        count, at = count + self.popped[at], self.fail[at]
                    self.fail[node], self.popped[node] = self.children[at][byte], count
                self.rest[node] = self.popped[node] + self.rest[self.fail[node]]
                below += ((node, b, child) for b, child in self.children[node].items())
            level = below

    def count(self, word: bytes) -> int:
        """The number of pieces that repeated longest matches cut ``word`` into."""
        children, fail, popped = self.children, self.fail, self.popped
        total = at = 0
        for byte in word:
            while byte not in children[at]:
                total += popped[at]
                at = fail[at]
            at = children[at][byte]
        return total + self.rest[at]


class _Memo(dict):
    """Piece counts of the words met so far."""

    def __init__(self, counter: PieceCounter) -> None:
        self._count = counter.count

    def __missing__(self, word: str) -> int:
        count = self._count(b" " + word.encode())
        if len(word) < 40:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = count
        return count


def count_tokens(df: DataFrame, vocabulary: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and ``n_tokens``, the word pieces of its whole text.

    Words lie between white space and are matched with one space in front. NULL, empty and blank
    texts have 0 tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # the size of the vocabulary file
    name = f"word pieces {uuid4()}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = kept(name, lambda: _Memo(PieceCounter(shared.value))).__getitem__
        for batch in batches:
            counts = [sum(map(pieces_of, t.as_py().split())) if t.is_valid else 0 for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts, pa.int64())], ["key", "n_tokens"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, keyed(rows, "n_tokens long")).withColumnRenamed("key", key)
