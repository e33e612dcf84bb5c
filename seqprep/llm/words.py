"""Whole-batch word splitting and hashing on the bytes of an Arrow text column.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).  All
functions work on the UTF-8 bytes that Arrow already holds, so no Python
string is made for a word unless a caller asks for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
PIECE = 1 << 20
_powers: dict[str, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (plus the total)."""
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = word[rows]
    last = word.copy()
    last[:-1] &= ~word[1:]
    tails = rows[rows > 0] - 1
    last[tails] = word[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BYTE_BASE and of its inverse modulo 2^64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        base = int(BYTE_BASE)
        for name, b in (("up", base), ("down", pow(base, -1, 1 << 64))):
            table = np.full(n, b, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: differences of a running polynomial, mixed."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + PIECE)))
        piece = data[base:ends[j - 1]]
        up, down = _power_tables(max(PIECE, len(piece)) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:len(piece)], out=total[1:])
        a = starts[i:j] - base
        out[i:j] = (total[ends[i:j] - base] - total[a]) * down[a]
        i = j
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of n consecutive words; runs may cross rows, which callers cut off."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    power, out, out_n = hashes, None, 0
    size, base, mask = 1, int(WORD_BASE), (1 << 64) - 1
    factor = base
    while True:
        if n & size:
            if out is None:
                out, out_n = power, size
            else:
                m = len(hashes) - out_n - size + 1
                out = out[:m] * np.uint64(factor) + power[out_n:out_n + m]
                out_n += size
        if size * 2 > n:
            return mix(out[:len(hashes) - n + 1])
        m = len(hashes) - 2 * size + 1
        power = power[:m] * np.uint64(factor) + power[size:size + m]
        factor = factor * factor & mask
        size *= 2
