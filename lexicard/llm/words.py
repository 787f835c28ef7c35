"""Word and n-gram hashes of whole texts, computed on arrays instead of word by word.

A text is taken as UTF-8 bytes. Words are runs of bytes other than ASCII white
space, with A-Z lower-cased. A word's hash is a polynomial over its bytes,
modulo 2**64, read off running sums; so no Python object is made for a word, and
every worker computes the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled together, which take some 30 times their memory; a longer text is one piece of work of its own.
BLOCK = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of the base and of its inverse, grown when a longer block comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def need(cls, n: int) -> None:
        if len(cls.up) < n:
            n = max(n, BLOCK)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            one = np.ones(1, np.uint64)
            cls.up = np.cumprod(np.concatenate([one, np.full(n - 1, _BASE)]))
            cls.down = np.cumprod(np.concatenate([one, np.full(n - 1, inverse)]))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` reads the hash of any span."""
    _Powers.need(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _Powers.up[:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans have equal hashes wherever they lie."""
    return mix((prefix[end] - prefix[start]) * _Powers.down[start])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string array into blocks: first row, bytes, and the rows' bounds in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words, and for each text the range of its words."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A text's edge ends a word even without white space.
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hash(prefix_hash(_LOWER[data]), start, end)
    return hashes, start, end, np.searchsorted(start, bounds)


def shingles(hashes: np.ndarray, ranges: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word shingles, and for each text the range of its shingles.

    A text of fewer than n words is one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(ranges)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_ranges = np.concatenate([[0], np.cumsum(sizes)])
    total = int(out_ranges[-1])
    if not total:
        return np.zeros(0, np.uint64), out_ranges
    start = np.arange(total) - np.repeat(out_ranges[:-1] - ranges[:-1], sizes)
    length = np.repeat(np.minimum(counts, n), sizes)
    out = length.astype(np.uint64)
    for i in range(n):
        there = i < length
        out = np.where(there, mix(out * _BASE + hashes[np.minimum(start + i, len(hashes) - 1)]), out)
    return out, out_ranges
