"""Alignment of a byte-level BPE tokenizer with a SentencePiece model on the same texts.

Both cut the same bytes, so a token start on one side lies in exactly one token of
the other side. Looking up all starts in both directions gives every pair of
tokens that overlap. Where two of them end together, both sides have a common
border, and these borders cut a text into groups of tokens with equal bytes.
"""

from __future__ import annotations

import itertools
import json
import os
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from .tokens import supported
from .words import CUT, Recent, blocks, parts

BLOCK_CHARS = 1 << 18
FIELDS = ["n_a", "n_b", "n_groups", "groups", "links"]
RESULT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,links:array<bigint>>"


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Sides:
    """Both tokenizers: the ids of words on either side, and the bytes of each id."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.left, self.right = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.left.encode_special_tokens = True  # their strings in a text are plain text
        letters = _byte_letters()
        self.left_bytes = [bytes(letters.get(c, 63) for c in self.left.id_to_token(i) or "") for i in range(self.left.get_vocab_size())]
        self.right_bytes = []
        for i in range(self.right.get_piece_size()):
            piece = self.right.id_to_piece(i)
            self.right_bytes.append(
                bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else
                b"" if self.right.is_unknown(i) or self.right.is_control(i) else piece.replace("▁", " ").encode())
        self.left_size, self.right_size = (np.array([len(b) for b in side]) for side in (self.left_bytes, self.right_bytes))
        self.left_bytes, self.right_bytes = (pa.array(side, pa.large_binary()) for side in (self.left_bytes, self.right_bytes))
        self.ids = max(len(self.left_size), len(self.right_size))
        # Each id as text, before another of its side, before the other side, before the next group and at the end.
        self.texts = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)], pa.large_string())
        self.recent = Recent(self.encode, 300_000)

    def encode(self, words: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """The ids (int32 bytes) of a space and each word on both sides."""
        if words:
            left = [e.ids for e in self.left.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
            yield from zip(packed(left), packed(self.right.encode(words, num_threads=1)), strict=True)

    def odd_rows(self, texts: list[list[str]], ids: list[np.ndarray], row_ends: list[np.ndarray]) -> set[int]:
        """Texts whose tokens have other bytes than a space and the text on one side."""
        wanted = [(" " + " ".join(words)).encode() if words else b"" for words in texts]
        ends = np.cumsum([len(w) for w in wanted])
        odd = set()
        for tokens, own, at in zip((self.left_bytes, self.right_bytes), ids, row_ends, strict=True):
            joined = tokens.take(pa.array(own))
            places = np.frombuffer(joined.buffers()[1], np.int64, len(own) + 1) if len(own) else np.zeros(1, np.int64)
            data = (joined.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[:places[-1]]
            if not np.array_equal(places[at], ends) or data != b"".join(wanted):
                starts = [0, *places[at][:-1]]
                odd.update(i for i, (lo, hi) in enumerate(zip(starts, places[at], strict=True)) if data[lo:hi] != wanted[i])
        return odd


def packed(ids: list[list[int]]) -> Iterator[bytes]:
    """Each list as int32 bytes."""
    data, at = array("i", itertools.chain.from_iterable(ids)).tobytes(), 0
    for own in ids:
        yield data[at:(at := at + 4 * len(own))]


def overlaps(row_a: np.ndarray, start_a: np.ndarray, row_b: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all tokens that share bytes; starts ascend over all rows."""
    a = pd.DataFrame({"row": row_a, "at": start_a, "a": np.arange(len(row_a))})
    b = pd.DataFrame({"row": row_b, "at": start_b, "b": np.arange(len(row_b))})
    over_a = pd.merge_asof(a, b, on="at", by="row")
    over_b = pd.merge_asof(b, a, on="at", by="row")
    # Tokens that start together have found each other in both directions.
    over_b = over_b[start_a[over_b["a"].to_numpy()] != start_b] if len(a) else over_b
    return (np.concatenate([over_a["a"], over_b["a"]]).astype(np.int64),
            np.concatenate([over_a["b"], over_b["b"]]).astype(np.int64))


def group_texts(sides: Sides, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
                last: np.ndarray, row_ends: np.ndarray) -> pa.Array:
    """The ids of each row's groups as text, like 1,2|3;4|5; groups end at ``ends_a`` and ``ends_b``, rows in groups ``last``."""
    kind_a, kind_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    kind_a[ends_a - 1], kind_b[ends_b - 1] = 1, 2
    kind_b[ends_b[last] - 1] = 3
    order = np.empty(len(a) + len(b), np.int64)
    before_b = np.concatenate([[0], ends_b])[:-1]
    order[np.arange(len(a)) + np.repeat(before_b, np.diff(ends_a, prepend=0))] = a + sides.ids * kind_a
    order[np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))] = b + sides.ids * kind_b
    text = sides.texts.take(pa.array(order))
    places = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1) if len(text) else np.zeros(1, np.int64)
    return pa.LargeStringArray.from_buffers(len(row_ends), pa.py_buffer(places[np.concatenate([[0], row_ends])]),
                                            text.buffers()[2] or pa.py_buffer(b"")).cast(pa.string())


def align_block(sides: Sides, texts: list[list[str]]) -> pa.Array:
    """Align texts that are given as words; a text whose tokens have other bytes has none."""
    known = sides.recent.of(set().union(*texts))
    words = [list(map(known.__getitem__, text)) for text in texts]
    ids, rows, ends, counts = [], [], [], []
    for side, size in enumerate((sides.left_size, sides.right_size)):
        own = [b"".join(map(itemgetter(side), text)) for text in words]
        ids.append(np.frombuffer(b"".join(own), np.int32))
        counts.append(np.array([len(x) // 4 for x in own], np.int64))
        rows.append(np.repeat(np.arange(len(texts)), counts[-1]))
        ends.append(np.cumsum(size[ids[-1]]))
    if odd := sides.odd_rows(texts, ids, [np.cumsum(c) for c in counts]):
        return align_block(sides, [[] if i in odd else text for i, text in enumerate(texts)])
    (a, b), (end_a, end_b) = ids, ends
    at_a, at_b = overlaps(rows[0], np.concatenate([[0], end_a])[:-1], rows[1], np.concatenate([[0], end_b])[:-1])
    together = end_a[at_a] == end_b[at_b]
    link_a, link_b = np.sort(at_a[together]), np.sort(at_b[together])  # borders stand in one order on both sides
    links = np.searchsorted(rows[0][link_a], np.arange(len(texts)), "right")
    n_groups = np.diff(links, prepend=0)
    groups = group_texts(sides, a, b, link_a + 1, link_b + 1, links[n_groups > 0] - 1, np.cumsum(counts[0] + counts[1]))
    pairs = pa.array(a[link_a].astype(np.int64) << 32 | b[link_b])
    return pa.StructArray.from_arrays([*map(pa.array, counts), pa.array(n_groups), groups, pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], links]), pa.int32()), pairs)], FIELDS)


def align(documents: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """The documents with ``tokens``, new or in place of a column of that name: (n_a, n_b, n_groups, groups, links) of space and text.

    ``groups`` names the ids on both sides between common borders, like
    1,2|3;4|5. ``links`` holds the two tokens that end at each border, as
    a << 32 | b. A text that is null or
    empty, or whose tokens have other bytes than itself, has no tokens. The
    model files are read by the driver; they must cut texts at single spaces
    (no normalisation, no piece that crosses from a letter to a space).
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
    spec = model.normalizer_spec
    if not supported(json.loads(byte_level)):
        raise ValueError(f"{byte_level_path} is not a byte-level BPE tokenizer without normalizer")
    if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
            or any("▁" in p.piece.lstrip("▁") for p in model.pieces)):
        raise ValueError(f"{pieces_path} changes texts or has pieces that cross a space")
    held = documents.sparkSession.sparkContext.broadcast((byte_level, pieces))

    @F.arrow_udf(RESULT)
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sides = Sides(*held.value)
        for texts in itertools.chain.from_iterable(blocks(c, BLOCK_CHARS) for c in columns):
            long = texts.pop() if texts and len(texts[-1]) > BLOCK_CHARS else None
            yield align_block(sides, [CUT.split(text) if text else [] for text in texts])
            if long:
                yield align_long(sides, long)

    return documents.withColumn("tokens", tokens(documents["text"]))


def align_long(sides: Sides, text: str) -> pa.Array:
    """Align a long text part by part: both sides have a border between two parts."""
    found = []
    for part in parts(text, BLOCK_CHARS):
        found.append(align_block(sides, [CUT.split(part)]))
        if not found[-1].field("n_a")[0].as_py():
            return align_block(sides, [[]])
    whole = pa.concat_arrays(found)
    links = whole.field("links").flatten()
    return pa.StructArray.from_arrays(
        [*(pa.array([pc.sum(whole.field(k)).as_py()]) for k in FIELDS[:3]), pa.array([";".join(whole.field("groups").to_pylist())]),
         pa.ListArray.from_arrays(pa.array([0, len(links)], pa.int32()), links)], FIELDS)


def link_counts(links: DataFrame) -> DataFrame:
    """(link, count, best) for each pair of ids in the array column ``links``, over all rows.

    ``best`` marks the highest count of a ``b`` id, ties included. Of two linked
    tokens, one ends in the bytes of the other. So there are fewer pairs than
    all tokens have bytes: half a million or so for two large vocabularies,
    however large the corpus.
    """
    counts = links.select(F.explode("links").alias("link")).groupBy("link").count()
    b = F.col("link").bitwiseAND((1 << 32) - 1).alias("b")
    most = counts.groupBy(b).agg(F.max("count").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored rows with ``links`` and a unique ``row``.

    ``n_best`` counts the links whose pair has its ``b`` id's highest count in
    all rows, ``count_sum`` sums the pairs' counts. Rows without links get 0.
    """
    counts = F.broadcast(link_counts(aligned))  # its size is bounded by the vocabularies
    sums = (aligned.select("row", F.explode("links").alias("link")).join(counts, "link")
            .groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")))
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
