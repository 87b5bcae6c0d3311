"""Words and word runs of many texts at once, as 64-bit hashes in numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Texts are taken in slices of a
few megabytes, so memory follows the slice or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(SEPARATORS)] = 0
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]: at[-1]], at - at[0]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, begins) of runs of texts that hold about ``size`` bytes or a single text."""
    data, at = text_bytes(texts)
    row = 0
    while row < len(at) - 1:
        to = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, data[at[row]: at[to]], at[row: to + 1] - at[row]
        row = to
    # Arrow keeps what it freed, and the process goes on to other work
    pa.default_memory_pool().release_unused()


def words_of(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, byte where it begins, and the first word of each text (one more at the end)."""
    values = _VALUES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    begin = np.flatnonzero(begins)
    if not len(begin):
        return np.zeros(0, np.uint64), begin, np.zeros(len(at), np.int64)
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(data) - 1).bit_length()) if len(data) > 1 else SLICE_BYTES)
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, begin) * down[begin]), begin, np.searchsorted(begin, at)


def runs_of(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the run of ``width`` words that begins at each word; the last ones lack words and aren't valid."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        out = out * np.uint64(_MULTIPLIER) + words[i: i + len(out)]
    return mix(out)


def word_sets(data: np.ndarray, at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``width`` words, ascending; fewer words make one run."""
    words, _, first = words_of(data, at)
    runs = runs_of(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a: b - width + 1])
        elif b > a:
            yield runs_of(words[a:b], b - a) + np.uint64(b - a)
        else:
            yield runs[:0]
