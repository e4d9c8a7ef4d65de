"""Vectorised views of Arrow text columns, for code that runs inside Spark tasks.

A slice of a text column is one byte buffer plus one offset per row. Words,
their hashes and their documents are then numpy arrays over that buffer, so no
Python object is made per word. Missing texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_PRIME = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + rows`` of a column: UTF-8 bytes and row offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows, each of about ``max_bytes`` at most.

    A row longer than that gets a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: ASCII white space separates words; every other byte belongs to one.
NOT_SPACE = ~byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: ASCII letters and digits and all bytes of non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


@dataclass
class Words:
    """Words of a slice: byte spans in text order, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def row_of(self) -> np.ndarray:
        """The row, within the slice, that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def find_words(part: TextSlice, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Runs of word bytes; a row's end always ends a word."""
    inside = word_bytes[part.data]
    fresh = np.zeros(len(inside) + 1, bool)
    fresh[part.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | fresh[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, part.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = -(-n // (1 << 20)) << 20
        for name, base in (("up", _PRIME), ("down", pow(_PRIME, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes in any slice of any run."""
    up, down = _powers(len(data) + 1)
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and where each row's shingles begin.

    A row with fewer words, but not none, gives one shingle of all its words.
    """
    counts = np.diff(rows)
    wanted = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(wanted)))
    at = np.arange(begins[-1]) + np.repeat(rows[:-1] - begins[:-1], wanted)
    stop = np.repeat(rows[1:], wanted)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < stop
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(inside, mix(out + word + np.uint64(k + 1)), out)
    return out, begins


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows without any give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]
