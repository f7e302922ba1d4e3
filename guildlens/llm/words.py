"""Texts cut at spaces where byte-level BPE and SentencePiece models cut them too.

A single space between two other characters begins a new token in both kinds of
tokenizer. So a text's tokens are those of its words, each with the space before
it, and a word that returns needs no second encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

CUT = re.compile(r"(?<=[^ ]) (?=\S)")
VISIBLE = np.arange(256) > 32  # bytes that surely begin no white space
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, without the single space between two of them."""
    at = 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


class Recent:
    """Values by word, made for many new words at once; words not used lately are forgotten.

    About ``room`` words stay, and the ``room`` before them until they are used again.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], room: int = 200_000):
        self.make, self.room, self.known, self.older, self.long = make, room, {}, {}, []

    def of(self, words: set[str]) -> dict:
        """A dictionary that has a value for each of these words until the next call."""
        for word in self.long:
            self.known.pop(word, None)
        if len(self.known) > self.room:
            self.known, self.older = {}, self.known
        new = []
        for word in words.difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        new.sort()
        self.long = [word for word in new if len(word) > 100]
        self.known.update(zip(new, self.make(new), strict=True))
        return self.known


def blocks(column: Iterable, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of an Arrow column in lists of about ``size`` characters; null counts as empty."""
    block, held = [], 0
    for value in column:
        block.append(value.as_py() or "")
        held += len(block[-1])
        if held > size:
            yield block
            block, held = [], 0
    yield block


def slices(texts: pa.LargeStringArray, size: int = 1 << 21) -> Iterator[pa.LargeStringArray]:
    """The texts in slices of about ``size`` bytes."""
    ends, at = _ends(texts), 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size)))
        yield texts[at:stop]
        at = stop


def spaced_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of all texts, each with the space before it, and how many words stand before each text and after the last.

    Joined, they give the texts again. Texts must not be null.
    """
    ends, held = _ends(texts), texts.buffers()[2] or pa.py_buffer(b"")
    data, rows = np.frombuffer(held, np.uint8)[ends[0]:ends[-1]], ends - ends[0]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-2] = (data[1:-1] == 32) & (data[:-2] > 32) & VISIBLE[data[2:]]
    begins[rows[1:] - 1] = False  # a space at a text's end has nothing behind it
    begins[rows] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts + ends[0]), held)
    return words, np.searchsorted(starts, rows)


def _ends(texts: pa.LargeStringArray) -> np.ndarray:
    """Where each text begins in the data, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
