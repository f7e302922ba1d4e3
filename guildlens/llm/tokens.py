"""Exact token counts of a byte-level BPE tokenizer, mostly without merging.

The tokenizer cuts a text into pieces and merges the bytes of each piece. Which
vocabulary strings come out as one token is settled once, by encoding them all.
Counting then looks pieces up: those strings count 1, and only other pieces are
merged, once for as long as they stay in the task's bounded memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _BLANK + r"\p{L}\p{N}]+|["
          + _BLANK + r"]+(?![^" + _BLANK + r"])|[" + _BLANK + r"]+")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as exactly one token, proved by encoding each."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in strings if s and "\ufffd" not in s and s not in special]
    return [s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False), strict=True)
            if len(e.ids) == 1]


class PieceCounts(dict):
    """Tokens by piece: whole tokens stay, merged pieces are forgotten beyond ``room`` of them."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str], room: int = 300_000):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole, self.room = tokenizer, whole, room

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n

    def trim(self) -> None:
        if len(self) > len(self.whole) + self.room:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))


def supported(settings: dict) -> bool:
    """Whether a tokenizer file describes what this module counts: plain byte-level BPE."""
    cut = settings.get("pre_tokenizer") or {}
    return (settings["model"].get("type", "BPE") == "BPE" and not settings.get("normalizer")
            and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space"))


def token_count(documents: DataFrame, tokenizer_path: str) -> Column:
    """Tokens of the text column as the tokenizer gives them, without begin or end tokens.

    Special strings inside a text count as one token each, as the tokenizer
    library does by default. A null or empty text has none. The file is read
    by the driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    if not supported(json.loads(content)):
        raise ValueError(f"{tokenizer_path} is not a byte-level BPE tokenizer without normalizer")
    tokenizer = Tokenizer.from_str(content)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    held = documents.sparkSession.sparkContext.broadcast((content, whole_tokens(tokenizer)))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text, whole = held.value
        counts = PieceCounts(Tokenizer.from_str(text), whole)
        pieces = regex.compile(PIECES).findall
        cut = regex.compile("|".join(map(regex.escape, special))).split if special else None
        for column in batches:
            found = []
            for value in column:
                parts = [value.as_py() or ""]
                if special and any(s in parts[0] for s in special):
                    parts = cut(parts[0])
                found.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces(p))) for p in parts))
                counts.trim()
            yield pa.array(found, pa.int64())

    return count(documents["text"])
