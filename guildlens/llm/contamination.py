"""Passages of benchmark items inside documents, found in spite of small edits.

An occurrence of an item with few edits shares many character q-grams with it,
and they lie on nearby diagonals (place in the document minus place in the item).
Shared q-grams are counted in overlapping bands of diagonals. Bands with as many
as the edit budget guarantees are verified by an alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import grams

Q = 8
_MAP_BITS = 20
_BLANK = np.where(grams.SPACE, 32, grams.LOWER).astype(np.uint8)


class PassageIndex:
    """Sorted q-grams of benchmark texts (lower-case UTF-8), with each item's edit budget."""

    def __init__(self, ids: list, texts: list[bytes], edit_rate: float):
        self.ids = ids
        self.texts = [_BLANK[np.frombuffer(t, np.uint8)] for t in texts]
        size = np.array([len(t) for t in self.texts], np.int64)
        # With more edits than this, an occurrence need not share any q-gram.
        self.edits = np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q)
        self.needed = size - Q + 1 - Q * self.edits
        gram, item, place = [], [], []
        for i, text in enumerate(self.texts):
            own, whole = grams.byte_grams(text, np.array([0, len(text)]), Q)
            gram.append(own[whole])
            item.append(np.full(len(gram[-1]), i))
            place.append(np.arange(len(gram[-1])))
        gram, self.item, self.place = (np.concatenate(x) for x in (gram, item, place))
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.place = gram[order], self.item[order], self.place[order]
        self.seen = np.zeros(1 << _MAP_BITS, bool)
        self.seen[grams.buckets(self.gram, _MAP_BITS)] = True

    def search(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(row, item, place in the row, edits) of the best occurrence of each item in each row."""
        text = _BLANK[data]
        gram, whole = grams.byte_grams(text, starts, Q)
        at = np.flatnonzero(self.seen[grams.buckets(gram, _MAP_BITS)] & whole)
        lo, hi = np.searchsorted(self.gram, gram[at]), np.searchsorted(self.gram, gram[at], "right")
        count = hi - lo
        own = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo, count)
        item, diagonal = self.item[own], np.repeat(at, count) - self.place[own]
        width = self.edits[item] + 1
        inside = diagonal >= -width
        item, band = item[inside], diagonal[inside] // width[inside] + 2
        span = len(data) + 3
        # A q-gram's diagonal lies in two overlapping bands, each two widths wide.
        key, shared = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
        good = shared >= self.needed[key // span]
        found, items, parts = [], [], []
        for k in key[good]:
            i = int(k // span)
            wide = int(self.edits[i]) + 1
            first = (int(k % span) - 2) * wide
            middle = min(max(first + wide + len(self.texts[i]) // 2, 0), len(data) - 1)
            row = int(np.searchsorted(starts, middle, "right")) - 1
            found.append((row, i, max(first - int(starts[row]), 0)))
            items.append(self.texts[i])
            parts.append(_part(text, first, len(self.texts[i]) + 2 * wide, int(starts[row]), int(starts[row + 1])))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for (row, i, place), edits in zip(found, align(items, parts).tolist(), strict=True):
            if edits <= self.edits[i] and edits < best.get((row, i), (edits + 1,))[0]:
                best[row, i] = edits, place
        return [(row, i, place, edits) for (row, i), (edits, place) in sorted(best.items())]


def _part(text: np.ndarray, first: int, size: int, lo: int, hi: int) -> np.ndarray:
    """text[first:first + size], with 0 for places outside of text[lo:hi]."""
    part = np.zeros(size, np.uint8)
    a, b = max(first, lo), min(first + size, hi)
    if a < b:
        part[a - first:b - first] = text[a:b]
    return part


def align(items: list[np.ndarray], parts: list[np.ndarray], cells: int = 1 << 20) -> np.ndarray:
    """Fewest edits that turn each item into a stretch of its part.

    The letters by which a part is longer than its item are the width of the
    band of diagonals. Items of like size are aligned together, letter by
    letter, in groups of about ``cells`` letters.
    """
    edits = np.zeros(len(items), np.int64)
    length, size = (np.array([len(x) for x in texts], np.int64) for texts in (items, parts))
    order = np.lexsort((length, np.frexp(size)[1]))
    group = np.frexp(size[order])[1] + 64 * (np.cumsum(size[order]) // cells)
    for own in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if len(own):
            own = own[np.argsort(length[own], kind="stable")]
            edits[own] = _align_together([items[j] for j in own], [parts[j] for j in own], length[own], size[own])
    return edits


def _align_together(items: list[np.ndarray], parts: list[np.ndarray], length: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``align`` for items sorted by length."""
    far = np.int32(1 << 30)
    width = size - length
    steps = np.arange(width.max(), dtype=np.int32)
    letters = np.zeros((len(items), length[-1]), np.uint8)
    text = np.zeros((len(items), length[-1] + len(steps)), np.uint8)
    for j, (item, part) in enumerate(zip(items, parts, strict=True)):
        letters[j, :len(item)], text[j, :len(part)] = item, part
    outside = np.where(steps >= width[:, None], far, np.int32(0))
    row = outside.copy()
    for i, ended in enumerate(np.searchsorted(length, np.arange(length[-1]), "right")):
        now = row[ended:]
        changed = now + (text[ended:, i:i + len(steps)] != letters[ended:, i:i + 1])
        np.minimum(changed[:, :-1], now[:, 1:] + 1, out=changed[:, :-1])
        changed = np.minimum.accumulate(changed - steps, axis=1) + steps
        np.maximum(changed, outside[ended:], out=now)
    return row.min(1)


def passages(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, block_bytes: int = 4 << 20) -> Column:
    """Benchmark items found in the text column, as an array of (item_id, place, edits).

    ``benchmark`` has item_id and text. An item counts as found when a part of
    the text differs from it by at most ``edit_rate`` edits per byte, case and
    kind of white space aside; ``place`` is the byte near which it starts.
    Null texts hold nothing. Items without text, and those shorter than 8
    bytes, which occur anywhere by chance, are not searched. A large benchmark
    is searched in blocks of about ``block_bytes``, so no task holds more.
    """
    spark = documents.sparkSession
    items = (benchmark.select(F.col("item_id").cast("string"), F.lower("text").alias("text"))
             .filter(F.octet_length("text") >= Q).distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    found = []
    for k in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if own:
            held = spark.sparkContext.broadcast(([r["item_id"] for r in own], [r["text"].encode() for r in own]))
            found.append(_search(held, edit_rate)(F.lower(documents["text"])))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    result = f"array<struct<item_id:{kind},place:bigint,edits:bigint>>"
    return F.concat(*found).cast(result) if found else F.array().cast(result)


def _search(held, edit_rate: float):
    kind = pa.struct([("item_id", pa.string()), ("place", pa.int64()), ("edits", pa.int64())])

    @F.arrow_udf("array<struct<item_id:string,place:bigint,edits:bigint>>")
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(*held.value, edit_rate)
        for column in columns:
            hits = [[] for _ in range(len(column))]
            for at, data, starts in grams.text_blocks(column):
                for row, i, place, edits in index.search(data, starts):
                    hits[at + row].append({"item_id": index.ids[i], "place": place, "edits": edits})
            yield pa.array(hits, pa.list_(kind))

    return search
