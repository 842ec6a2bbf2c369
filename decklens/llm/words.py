"""Words of many texts at once: an Arrow string column cut into hashed words with numpy.

A word is a maximal run of characters other than space and the control
characters tab to carriage return; A-Z count as a-z. All functions work on the
UTF-8 bytes of a column, so a task spends no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; longer rows are hashed in pieces of this size.
PIECE_BYTES = 1 << 19

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

_FOLD = np.arange(256)
_FOLD[65:91] += 32
#: A number for each byte, and the same with A-Z as a-z.
EXACT = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = EXACT[_FOLD]
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWERS = _powers(_BASE, PIECE_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), PIECE_BYTES + 1)


@dataclass
class Words:
    """Words of consecutive rows: byte spans in ``data``, a hash each, and ``rows[i]:rows[i + 1]`` for row i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row in them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` bytes together, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes_of: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span of ``data``, in order and without overlap; pieces end between words, and a word longer than a piece is folded."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + PIECE_BYTES, "right")))
        if ends[first] - base > PIECE_BYTES:
            value = np.uint64(0)
            for at in range(base, ends[first], PIECE_BYTES):
                codes = codes_of[data[at : min(at + PIECE_BYTES, ends[first])]]
                value = mix(np.array([value + (codes * _POWERS[: len(codes)]).sum(dtype=np.uint64)]))[0]
            out[first] = value
        else:
            codes = codes_of[data[base : ends[last - 1]]]
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * _POWERS[: len(codes)], out=sums[1:])
            a, b = starts[first:last] - base, ends[first:last] - base
            out[first:last] = (sums[b] - sums[a]) * _INVERSES[a]
        first = last
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of the rows that ``offsets`` (from 0) cut ``data`` into."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    filled = offsets[:-1] < offsets[1:]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    first_bytes = offsets[:-1][filled]
    begins[first_bytes] = inside[first_bytes]
    stops = inside[:-1] & ~inside[1:]
    last_bytes = offsets[1:][filled] - 1
    stops[last_bytes] = inside[last_bytes]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the rows that ``offsets`` cut out of ``data``."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    starts, ends = word_spans(data, offsets)
    return Words(data, starts, ends, hash_spans(data, starts, ends, FOLDED), np.searchsorted(starts, offsets))


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, in order; fewer values make one window, none make none."""
    size_here = min(size, len(hashes))
    if size_here == 0:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size_here + 1
    total = np.full(n, size_here, np.uint64)
    for k in range(size_here):
        total += hashes[k : k + n] * _PLACES[k]
    return mix(total)
