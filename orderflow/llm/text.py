"""Vectorized views of text columns: words, lines and byte windows as 64-bit hashes.

Everything here works on the Arrow buffers of one batch inside a task. Texts are UTF-8 bytes,
white space is space and the bytes 9 to 13, and a document boundary always ends a word or line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _SYMBOLS.copy()
_LOWER[65:91] = _SYMBOLS[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``most`` bytes.

    Yields the first row's number, the bytes, and the offsets of each document in them. Null
    texts are empty. A document longer than ``most`` comes alone.
    """
    texts = (texts if texts.null_count == 0 else texts.fill_null("")).cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Hashes:
    """Hashes of any span of a byte string in constant time per span."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _SYMBOLS)[data] * powers[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes at every position that has them."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each document's end (from 0).

    ``gaps`` tells for each byte value whether it separates words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~gaps[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | breaks[1:-1]
    last[:-1] &= ~inside[1:] | breaks[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes, document boundaries ignored."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The document number of every item, from the cumulative counts of items."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Per document, the sorted distinct hashes of its ``width``-word shingles, ASCII letters lower-cased.

    A document with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    starts, ends, bounds = word_spans(data, offsets)
    words = Hashes(data, lower=True).spans(starts, ends)
    grams = rolling(words, width)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(grams[a : b - width + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            out.append(rolling(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
