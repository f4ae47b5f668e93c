"""Vectorised hashing of texts held in Arrow columns.

Texts are hashed in place: a batch's UTF-8 buffer is viewed as one numpy array,
so no Python string is made per word.  Hashes of any span come from one
polynomial prefix sum modulo 2**64, finished with a bijective mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Blank, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same values with A-Z read as a-z.
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHash:
    """Hashes of arbitrary spans of a symbol sequence; equal spans hash alike wherever they stand."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, n), out=self.total[1:])
        self.inverse = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, in order of their start."""
        n = len(self.total) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.total[length:] - self.total[:n]) * self.inverse[:n])


@dataclass
class TextSlice:
    """Some consecutive rows of a batch: ``data[bounds[i]:bounds[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self.bounds) - 1)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts (null: empty) in slices of about ``limit`` bytes; a longer text is a slice of its own."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte span and hash of each, and the range of words of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(text: TextSlice, values: np.ndarray = BYTE_VALUES) -> Words:
    word = ~IS_SPACE[text.data]
    edge = np.zeros(len(word) + 1, bool)
    edge[text.bounds] = True
    after_gap, before_gap = edge[:-1].copy(), edge[1:].copy()
    after_gap[1:] |= ~word[:-1]
    before_gap[:-1] |= ~word[1:]
    start = np.flatnonzero(word & after_gap)
    end = np.flatnonzero(word & before_gap) + 1
    return Words(start, end, SpanHash(values[text.data]).of(start, end), np.searchsorted(start, text.bounds))


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element, the index of the range of ``bounds`` that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))
