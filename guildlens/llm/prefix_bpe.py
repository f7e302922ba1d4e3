"""Byte-level BPE that keeps the last token of every prefix.

The tokens of a piece of text end in exactly one way, and so do those of each of
its prefixes. A prefix's last token is the one that fits behind the last token
of what stands before it. Two tokens fit together when no merge across them
comes before the merges inside them. With one token stored for each prefix, bytes
can be appended without looking back, and an edit only changes what lies near it.
"""

from __future__ import annotations

import base64
import itertools
import weakref
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .tokens import PIECES
from .words import Recent, slices, spaced_words

NEVER = 1 << 62
ROWS = 500  # decoded at once
WORDS = 1 << 20  # encoded at once
KEPT_WORDS = 80_000
KEPT = weakref.WeakKeyDictionary()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Vocabulary:
    """Tokens by rank, how to find them in bytes, and which of them may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.shorter = {}  # the longest other token that a token begins with
        for token, rank in ranks.items():
            self.shorter[rank] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
        self._edges: dict[int, tuple | None] = {}
        self.fits = Fits(self)

    def split(self, data: bytes) -> list[int]:
        """The tokens of one piece of text, looking only at prefixes that its tokens may end with.

        From each prefix the longest token that fits goes on. If none leads to
        the end, the prefix is given up for good, as its tokens are the only ones it has.
        """
        text, at, found, given_up = data.decode("latin-1"), 0, [-1], set()
        fits, shorter, sizes = self.fits, self.shorter, self.sizes
        while at < len(text):
            token = None
            for end, (token, size) in self.finder.iter_long(text, at):
                if end + 1 - size != at or end + 1 in given_up or not fits[found[-1] << 32 | token]:
                    break
                found.append(token)
                at = end + 1
            if at == len(text):
                break
            if token is None or end + 1 - size != at:
                raise ValueError(f"no token for byte {data[at]}")
            while token is None or at + sizes[token] in given_up or not fits[found[-1] << 32 | token]:
                if token is None:
                    given_up.add(at)
                    token = found.pop()
                    at -= sizes[token]
                token = shorter[token]
            found.append(token)
            at += sizes[token]
        return found[1:]

    def edges(self, rank: int) -> tuple[list, list] | None:
        """What stood at the token's end and at its start while it was merged, newest first.

        Each entry is (bytes, rank of the merge that used them up). None if
        merging never leads to the token: then only a whole piece can be it.
        """
        if rank not in self._edges:
            token = self.tokens[rank]
            pieces = [token[i:i + 1] for i in range(len(token))]
            last, first = [pieces[-1]], [pieces[0]]
            while len(pieces) > 1:
                best, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
                if best == NEVER:
                    break
                pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
                if i == len(pieces) - 1:
                    last.append(pieces[-1])
                if i == 0:
                    first.append(pieces[0])
            self._edges[rank] = None if len(pieces) > 1 else tuple(
                [(part, self.ranks[after] if after else NEVER) for part, after in zip(side, [*side[1:], None])][::-1]
                for side in (last, first))
        return self._edges[rank]


class Fits(dict):
    """Whether encoding two tokens' bytes together gives just these two, by left rank << 32 | right rank.

    The left rank is -1 at the start of a piece.
    """

    def __init__(self, vocabulary: Vocabulary, room: int = 500_000):
        super().__init__()
        self.edges, self.ranks, self.room = vocabulary.edges, vocabulary.ranks, room

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.room:
            self.clear()
        starts = self.edges(pair & 0xFFFFFFFF)
        self[pair] = fits = starts is not None and (pair < 0 or self._apart(self.edges(pair >> 32)[0], starts[1]))
        return fits

    def _apart(self, ends: list, starts: list) -> bool:
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = ends[i], starts[j]
            rank = self.ranks.get(a + b, NEVER)
            if rank < a_used and rank <= b_used and rank != NEVER:  # of equal merges, the left one comes first
                return False
            if i + 1 == len(ends) and j + 1 == len(starts):
                return True
            # Go back before the newer of both.
            if j + 1 == len(starts) or (i + 1 < len(ends) and self.ranks[a] > self.ranks[b]):
                i += 1
            else:
                j += 1


class Prefixes:
    """The tokens of one piece of text, as the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self._data, self.last = vocabulary, "", array("i", [-1])
        self.append(data)

    @property
    def data(self) -> bytes:
        return self._data.encode("latin-1")

    def _extend(self, stop: int) -> None:
        """Find the last tokens of the prefixes up to ``stop`` bytes."""
        v, last = self.vocabulary, self.last
        fits, done = v.fits, len(last)
        for at, (token, size) in v.finder.iter(self._data, max(done - v.longest, 0), stop):
            if at + 1 == done and fits[last[done - size] << 32 | token]:
                last.append(token)
                done += 1
        if done <= stop:
            raise ValueError(f"no token for byte {ord(self._data[done - 1])}")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored stays as it is."""
        self._data += more.decode("latin-1")
        self._extend(len(self._data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in the place of data[start:stop]; return how many prefixes were encoded again.

        A last token depends on no more than the two longest tokens' bytes
        before it. Once so many prefixes behind the edit end as they did
        before, so do all others.
        """
        old, moved, edit = self.last, len(new) - (stop - start), start + len(new)
        self._data = self._data[:start] + new.decode("latin-1") + self._data[stop:]
        self.last, reach, end = old[:start + 1], 2 * self.vocabulary.longest, start
        while end < len(self._data):
            end = min(max(end, edit) + reach, len(self._data))
            self._extend(end)
            if self.last[end - reach + 1:] == old[end - reach + 1 - moved:end + 1 - moved] and end - reach >= edit:
                self.last.extend(old[end + 1 - moved:])
                break
        return end - start

    def ids(self) -> array:
        found, end, last, sizes = array("i"), len(self._data), self.last, self.vocabulary.sizes
        while end:
            found.append(token := last[end])
            end -= sizes[token]
        found.reverse()
        return found


def piece_ids(vocabulary: Vocabulary, pieces: list[str]) -> Iterator[bytes]:
    """The ids (int32 bytes) of each piece."""
    for piece in pieces:
        data = piece.encode()
        whole = vocabulary.ranks.get(data)
        yield array("i", vocabulary.split(data) if whole is None else [whole]).tobytes()


class WordIds:
    """The ids of texts, put together from those of their words; a word that returns is not split or encoded again."""

    def __init__(self, vocabulary: Vocabulary, split: str):
        self.find = regex.compile(split).findall
        self.pieces = Recent(lambda pieces: piece_ids(vocabulary, pieces), KEPT_WORDS)
        self.words = Recent(self._encode, KEPT_WORDS)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        found = list(map(self.find, words))
        known = self.pieces.of(set(itertools.chain.from_iterable(found)))
        return (b"".join(map(known.__getitem__, pieces)) for pieces in found)

    def of_texts(self, texts: pa.LargeStringArray) -> pa.ListArray:
        words, rows = spaced_words(texts)
        found, ends = [], [np.zeros(1, np.int64)]
        for at in range(0, len(words), WORDS):
            part = words[at:at + WORDS].dictionary_encode()
            own = part.dictionary.to_numpy(zero_copy_only=False).tolist()
            known = self.words.of(set(own))
            ids = pa.array([known[word] for word in own], pa.large_binary()).take(part.indices)
            places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)
            found.append(np.frombuffer(ids.buffers()[2] or b"", np.int32, places[-1] // 4))
            ends.append(ends[-1][-1] + places[1:] // 4)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends)[rows], pa.int32()),
                                        pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def word_ids(ranks: Broadcast, split: str) -> WordIds:
    """The encoder for a vocabulary, kept for a worker's next tasks for as long as Spark keeps the vocabulary there."""
    kept = KEPT.setdefault(ranks, {})
    if split not in kept:
        kept[split] = WordIds(Vocabulary(ranks.value), split)
    return kept[split]


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file, read by the driver and sent to the tasks; its size doesn't depend on the data."""
    return spark.sparkContext.broadcast(read_ranks(path))


def encode(text: Column, ranks: Broadcast, split: str = PIECES) -> Column:
    """The ids of each text, as an array of int; each match of ``split`` is encoded by itself.

    A match that is a token stays whole. A null or empty text has no ids.
    Strings of special tokens are plain text. The split pattern must begin a
    new match at a single space between two other characters.
    """
    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_ids(ranks, split)
        for column in columns:
            texts = column.cast(pa.large_string()).fill_null("")
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(words.of_texts, slices(texts))])

    return ids(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes of each array of ids; null for null, and for an array with an unknown id."""
    @F.arrow_udf("binary")
    def data(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_id = dict(zip(ranks.value.values(), ranks.value, strict=True))
        tokens = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        known = np.array([i in by_id for i in range(len(tokens))])
        for column in columns:
            for at in range(0, len(column), ROWS):
                rows = column.slice(at, ROWS)
                flat = rows.flatten().fill_null(-1).to_numpy()
                good = (flat >= 0) & (flat < len(tokens))
                good[good] = known[flat[good]]
                joined = tokens.take(pa.array(np.where(good, flat, 0)))
                ends = np.frombuffer(joined.buffers()[1], np.int64, len(flat) + 1) if len(flat) else np.zeros(1, np.int64)
                row_ends = np.concatenate([[0], np.cumsum(np.asarray(rows.value_lengths().fill_null(0)))])
                wrong = np.concatenate([[0], np.cumsum(~good)])[row_ends]
                null = np.asarray(rows.is_null()) | (np.diff(wrong) > 0)
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [
                    None, pa.py_buffer(ends[row_ends]), joined.buffers()[2] or pa.py_buffer(b"")])
                yield pc.if_else(pa.array(null), None, texts).cast(pa.binary())

    return data(ids)
