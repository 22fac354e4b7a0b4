"""Word and word-window hashes of whole Arrow text columns.

Python tasks receive text as Arrow batches. The functions here hash every word
of many texts at once with array arithmetic instead of splitting each text into
strings: a word's hash is a polynomial over its bytes, read off a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at a time; a longer text is a slice of its own
SLICE_TEXTS = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the base and its inverse, grown to the longest slice seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            cls.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)], dtype=np.uint64)
            cls.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE_INVERSE)],
                                  dtype=np.uint64)
        return cls.up, cls.down


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of at most SLICE_TEXTS whole texts of about SLICE_BYTES.

    Yields (first row, bytes, bounds): text i of the run is
    bytes[bounds[i]:bounds[i + 1]]. Null texts are empty.
    """
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin in that list."""
    word = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # words do not run on from one text into the next
    before = np.r_[False, word[:-1]] if len(word) else word
    after = np.r_[word[1:], False] if len(word) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, off which any span's hash can be read."""
    up, _ = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[:len(data)], out=total[1:])
    return total


def read_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span, with A-Z read as a-z."""
    _, down = _Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``read_hashes`` for data that is needed only once."""
    return read_hashes(byte_sums(data), starts, ends)


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for each run of whole texts."""
    for first, data, bounds in text_slices(column):
        starts, ends, words = word_spans(data, bounds)
        yield first, span_hashes(data, starts, ends), words


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last few positions have none."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i:i + n]
    return mix(out)
