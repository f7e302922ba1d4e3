"""Fill-in-the-middle texts: each byte moves by a displacement of its own part.

A text is cut at two line ends into prefix, middle and suffix. In the output they
stand in another order behind marks. Every byte of a part moves equally far, so
a batch of texts needs only the displacements' changes at the cuts. Their running
sum tells each byte where it goes. Read in the other direction, the same sums say
where each byte of the text is found in the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from .grams import text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
WINDOW = 1 << 20
RESULT = "struct<form:string,n:bigint,prefix_chars:bigint,middle_chars:bigint,output:string>"


def draws(doc_id: Column, seed: int = 7) -> list[Column]:
    """Four repeatable numbers below 2 ** 32 for an id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def _displaced(begins: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (lo, hi, places) where byte i of lo to hi belongs; parts begin at ``begins``, in order."""
    change = np.diff(moves, prepend=0)
    sofar = 0
    for lo in range(0, size, WINDOW):
        hi = min(lo + WINDOW, size)
        steps = np.zeros(hi - lo, np.int64)
        own = slice(*np.searchsorted(begins, [lo, hi]))
        np.add.at(steps, begins[own] - lo, change[own])
        steps[0] += sofar
        places = np.cumsum(steps)
        sofar = int(places[-1])
        yield lo, hi, places + np.arange(lo, hi)


def _marks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places of all marks, the row of each)."""
    at = np.flatnonzero(data[:-2] == 60)
    at = at[(data[at + 2] == 62) & np.isin(data[at + 1], [80, 83, 77])]
    row = np.searchsorted(starts, at, "right") - 1
    whole = at + 3 <= starts[row + 1]
    return at[whole], row[whole]


def _strings(data: np.ndarray, starts: np.ndarray, null: np.ndarray | None = None) -> pa.Array:
    rows = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    return (rows if null is None else pc.if_else(pa.array(null), None, rows)).cast(pa.string())


def _rearrange(data: np.ndarray, starts: np.ndarray, h: np.ndarray, rate: int, suffix_first: int) -> pa.Array:
    lo, hi = starts[:-1], starts[1:]
    ends = np.flatnonzero(data == 10) + 1
    first, last = np.searchsorted(ends, lo, "right"), np.searchsorted(ends, hi, "right")
    feeds = last - first
    n = feeds + (hi > np.where(feeds > 0, ends[last - 1] if len(ends) else 0, lo))

    def cut(k: np.ndarray) -> np.ndarray:
        """The place behind the k-th line of each row."""
        at = ends[np.minimum(first + np.maximum(k, 1) - 1, len(ends) - 1)] if len(ends) else hi
        return np.where(k == 0, lo, np.where(k <= feeds, at, hi))

    one, two = h[0] % (n + 1), h[1] % (n + 1)
    a, b = cut(np.minimum(one, two)), cut(np.maximum(one, two))
    plain = (lo == hi) | (h[2] % 100 >= rate)
    plain[_marks(data, starts)[1]] = True
    spm = ~plain & (h[3] % 100 < suffix_first)
    psm = ~plain & ~spm

    size = hi - lo + 9 * ~plain
    out_starts = np.concatenate([[0], np.cumsum(size)])
    begin = out_starts[:-1]
    to_prefix = begin + 3 * psm + np.where(spm, 6 + hi - b, 0)
    to_suffix = begin + 3 * spm + np.where(psm, 6 + a - lo, 0)
    to_middle = begin + 9 + hi - b + a - lo
    moves = np.stack([to_prefix - lo, np.where(plain, begin - lo, to_middle - a), np.where(plain, begin - lo, to_suffix - b)], 1)
    output = np.empty(out_starts[-1], np.uint8)
    for i, j, places in _displaced(np.stack([lo, a, b], 1).ravel(), moves.ravel(), len(data)):
        output[places] = data[i:j]
    for mark, at in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for k, letter in enumerate(mark):
            output[at[~plain] - 3 + k] = letter

    inner = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that don't begin a character
    chars = [q - p - np.diff(np.searchsorted(inner, [p, q]), axis=0)[0] for p, q in ((lo, a), (a, b))]
    return pa.StructArray.from_arrays(
        [pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string()), pa.array(n, pa.int64()),
         *(pa.array(c, pa.int64(), mask=plain) for c in chars), _strings(output, out_starts)],
        ["form", "n", "prefix_chars", "middle_chars", "output"])


def rearrange(text: Column, numbers: list[Column], rate: int = 100, suffix_first: int = 50) -> Column:
    """(form, n, prefix_chars, middle_chars, output) for each text, cut by the four ``numbers`` of :func:`draws`.

    ``n`` counts the lines. Of 100 texts, ``rate`` are rearranged, and of those
    ``suffix_first`` begin with the suffix (form spm), the others with the
    prefix (psm). A text that is null or empty or holds a mark stays as it is
    (plain, no characters counted); null counts as empty.
    """
    @F.arrow_udf(RESULT)
    def moved(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for column, *numbers in columns:
            h = np.stack([x.to_numpy(zero_copy_only=False) for x in numbers])
            found = [_rearrange(data, starts, h[:, at:at + len(starts) - 1], rate, suffix_first)
                     for at, data, starts in text_blocks(column)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.struct(
                [("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]))

    return moved(text, *numbers)


def _restore(data: np.ndarray, starts: np.ndarray, spm: np.ndarray, psm: np.ndarray) -> pa.Array:
    lo, hi = starts[:-1], starts[1:]
    at, row = _marks(data, starts)
    counts = np.bincount(row, minlength=len(lo))
    wrong = (spm | psm) & (counts != 3)
    marked = (spm | psm) & ~wrong
    marks = np.stack([lo, lo, lo], 1)
    marks[marked] = at[marked[row]].reshape(-1, 3)
    order = np.where(spm[:, None], np.frombuffer(b"SPM", np.uint8), np.frombuffer(b"PSM", np.uint8))
    good = (data[marks[marked] + 1] == order[marked]).all(1) & (marks[marked, 0] == lo[marked])
    wrong[np.flatnonzero(marked)[~good]] = True
    marked &= ~wrong
    one, two, three = (np.where(marked, m, lo) for m in marks.T)
    prefix, prefix_end = np.where(spm, two, one) + 3, np.where(spm, three, two)
    suffix, suffix_end = np.where(spm, one, two) + 3, np.where(spm, two, three)
    size = np.where(marked, hi - lo - 9, np.where(wrong, 0, hi - lo))
    text_starts = np.concatenate([[0], np.cumsum(size)])
    begin = text_starts[:-1]
    a = np.where(marked, begin + prefix_end - prefix, begin)
    b = np.where(marked, text_starts[1:] - (suffix_end - suffix), begin)
    moves = np.stack([np.where(marked, prefix, lo) - begin, np.where(marked, three + 3, lo) - a, np.where(marked, suffix, lo) - b], 1)
    text = np.empty(text_starts[-1], np.uint8)
    for i, j, places in _displaced(np.stack([begin, a, b], 1).ravel(), moves.ravel(), len(text)):
        text[i:j] = data[places]
    return _strings(text, text_starts, wrong)


def restore(output: Column, form: Column) -> Column:
    """The texts that :func:`rearrange` was given, exactly; null where the marks don't suit the form."""
    @F.arrow_udf("string")
    def texts(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, forms in columns:
            spm, psm = (np.asarray(pc.equal(forms, f).fill_null(False)) for f in ("spm", "psm"))
            found = [_restore(data, starts, *(x[at:at + len(starts) - 1] for x in (spm, psm)))
                     for at, data, starts in text_blocks(column)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.string())

    return texts(output, form)
