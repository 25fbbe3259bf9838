"""Vectorised word and shingle hashes of whole texts.

A word is a run of characters other than space and the control characters
U+0009 to U+000D.  The Latin letters A to Z are lower-cased.  All hashes
are 64-bit and equal on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import utf8_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the row offsets into them."""
    data, rows = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside = word_bytes[data]
    first = np.zeros(len(data), bool)
    first[0] = True
    first[1:] = ~inside[:-1]
    first[rows[:-1][rows[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & inside)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = np.where(inside, _LOWER[data], np.uint64(0))[starts[0]:]
    values *= powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return hashes, np.searchsorted(starts, rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, in order, with the
    row offsets.  A row of fewer words gives its whole sequence as one."""
    counts = np.diff(rows)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    steps = powers(size, _STEP)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    index = np.arange(len(words))
    left = np.repeat(rows[1:], counts) - index  # words from here to the end of the row
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += np.where(left > k, padded[k:k + len(words)] * steps[k], np.uint64(0))
    first = index == np.repeat(rows[:-1], counts)
    keep = (left >= size) | first
    out = mix(total[keep] ^ np.minimum(left[keep], size).astype(np.uint64))
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return out, np.concatenate([[0], np.cumsum(made)])
