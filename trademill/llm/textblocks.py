"""Text columns as flat byte arrays, so that numpy can cut and hash a whole block at once.

A block holds the UTF-8 bytes of some consecutive rows. Spans of a block (words, n-grams,
phrases) are named by their start and end bytes and get 64-bit hashes that depend only on the
bytes in the span, never on the block they lie in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 512

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


class TextBlock(NamedTuple):
    """Rows ``first`` to ``first + len(bounds) - 1`` of a batch; row i is ``data[bounds[i]:bounds[i+1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[TextBlock]:
    """Cut a string column into blocks; NULL reads as empty text. A longer row is a block alone."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), row + max_rows, len(column))
        yield TextBlock(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def byte_kinds(**spans: str) -> np.ndarray:
    """A table of 256 byte kinds: 0 for bytes between tokens, else the number of the first span
    (a string of characters below U+0080) that lists the byte; bytes of other characters count as 1."""
    table = np.zeros(256, np.uint8)
    for number, characters in reversed(list(enumerate(spans.values(), 1))):
        table[np.frombuffer(characters.encode(), np.uint8)] = number
    table[128:] = 1
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
PLAIN_WORDS = byte_kinds(word="".join(chr(c) for c in range(128) if c != 32 and not 9 <= c <= 13))

#: Letters and digits, and runs of other signs, as tokens of their own.
WORDS_AND_SIGNS = byte_kinds(
    word="".join(chr(c) for c in range(128) if chr(c).isalnum()),
    sign="".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()),
)

#: Letters and digits only.
LETTERS_AND_DIGITS = byte_kinds(word="".join(chr(c) for c in range(128) if chr(c).isalnum()))

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def token_spans(block: TextBlock, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the tokens, and for each row the number of tokens before it (one more at the end)."""
    if not len(block.data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(block.rows + 1, np.int64)
    kind = kinds[block.data]
    edge = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[block.bounds] = True
    at = np.flatnonzero(edge)
    inside = kind[at[:-1]] != 0
    starts, ends = at[:-1][inside], at[1:][inside]
    return starts, ends, np.searchsorted(starts, block.bounds)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    h = hashes ^ (hashes >> _U64(30))
    h *= _U64(0xBF58476D1CE4E5B9)
    h ^= h >> _U64(27)
    h *= _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


class SpanHasher:
    """64-bit hashes of spans of one byte array, each in constant time from running sums.

    The sums are made for a section of the array at a time, so a very long text takes no more room than a
    section and the longest span together.
    """

    _powers = np.ones((2, 1), _U64)

    def __init__(self, data: np.ndarray) -> None:
        self._data = data

    @classmethod
    def _up_to(cls, n: int) -> np.ndarray:
        """Powers of the base, and of its inverse."""
        if cls._powers.shape[1] >= n:
            return cls._powers
        powers = np.full((2, max(n, 2 * BLOCK_BYTES)), _BASE, _U64)
        powers[1] = _U64(pow(_BASE, -1, 1 << 64))
        powers[:, 0] = 1
        np.cumprod(powers, axis=1, out=powers)
        if n <= 2 * BLOCK_BYTES:  # longer ones are rare; don't hold their tables
            cls._powers = powers
        return powers

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of spans whose starts ascend."""
        hashes = np.zeros(len(starts), _U64)
        for section in range(0, len(self._data), BLOCK_BYTES):
            first, stop = np.searchsorted(starts, [section, section + BLOCK_BYTES])
            if first < stop:
                own, last = starts[first:stop] - section, ends[first:stop] - section
                data = self._data[section : section + int(last.max())]
                powers, inverse = self._up_to(len(data) + 1)
                sums = np.zeros(len(data) + 1, _U64)
                np.add(data, _U64(1), out=sums[1:])
                sums[1:] *= powers[: len(data)]
                np.cumsum(sums, out=sums)
                hashes[first:stop] = (sums[last] - sums[own]) * inverse[own]
        return mix(hashes)


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """For items counted by ``bounds`` (items before each row), the row of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
