"""Words and character n-grams of whole Arrow text columns, without loops over words.

Text is read as UTF-8 bytes, a block of rows at a time. Words are runs of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row starts) for consecutive rows of a string column.

    A block holds as many rows as fit ``limit`` bytes, and one at least. Row i
    of a block is ``bytes[starts[i]:starts[i + 1]]``; a null is an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else []
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        yield lo, data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
        lo = hi


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _ODD
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the sequence left, right."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, position of each row's first word and the end)."""
    inside = ~SPACE[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = starts[(starts > 0) & (starts < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * power[:len(data)], out=total[1:])
    return mix((total[last] - total[first]) * inverse[first]), np.searchsorted(first, starts)


def byte_grams(data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(the n bytes at each position as one number, whether they lie in one row); n <= 8."""
    room = np.zeros(len(data) + 8, np.uint8)
    room[:len(data)] = data
    grams = np.ndarray(len(data), "<u8", room, strides=(1,)) & np.uint64(2 ** (8 * n) - 1)
    whole = np.ones(len(data), bool)
    for k in range(1, n):
        at = starts[1:] - k
        whole[at[at >= 0]] = False
    return grams, whole


def buckets(grams: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values into 2 ** bits buckets."""
    return (((grams ^ (grams >> np.uint64(29))) * _ODD) >> np.uint64(64 - bits)).astype(np.int64)


def row_numbers(starts: np.ndarray) -> np.ndarray:
    """The row of each position."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
