"""Text quality as a generalised additive model with pairwise interactions.

Each text is described by a few measures (shares of symbols and digits, word
length, repetition and so on). Every measure is cut into bins. Boosting visits
the measures in turn and adds the best shallow tree over one measure's bins to
that measure's lookup table; the most useful pairs of measures get
two-dimensional tables in the same way. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import grams

FEATURES = ("words", "word_length", "letters", "capitals", "digits", "stops", "symbols", "lines",
            "distinct_words", "doubled_words", "words_between_stops")
_CLASS = np.full(256, 5, np.int64)          # 5: other symbols
_CLASS[list(range(97, 123)) + list(range(128, 256))] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[ord(c) for c in ".,;:'\"?()-"]] = 3
_CLASS[[9, 11, 12, 13, 32]] = 4
_CLASS[10] = 6


def measures(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; an empty or null text gives zeros."""
    result = np.zeros((len(column), len(FEATURES)), np.float32)
    for at, data, starts in grams.text_blocks(column):
        rows = len(starts) - 1
        counts = np.bincount(grams.row_numbers(starts) * 8 + _CLASS[data], minlength=rows * 8).reshape(rows, 8)
        hashes, first = grams.word_hashes(data, starts)
        words = np.diff(first)
        of = np.repeat(np.arange(rows), words)
        same = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        order = np.argsort(hashes, kind="stable")
        order = order[np.argsort(of[order], kind="stable")]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[1:] != of[:-1])
        size, n = np.maximum(np.diff(starts), 1), np.maximum(words, 1)
        lower, upper, digit, stop, blank, symbol, line = counts.T[:7]
        result[at:at + rows] = np.stack([
            np.log1p(words), (size - blank - line) / n, (lower + upper) / size, upper / size, digit / size,
            stop / size, symbol / size, line / n, np.bincount(of[new], minlength=rows) / n,
            np.bincount(of[1:][same], minlength=rows) / n, np.log1p(n / (stop + 1))], 1) * (words > 0)[:, None]
    return result


def measures_of(texts: list[str]) -> np.ndarray:
    """Measures of texts held in a list."""
    return measures(pa.array(texts, pa.large_string()))


@dataclass(frozen=True)
class AdditiveModel:
    """``edges``: bin limits by feature; ``tables``: log-odds by bin; ``pairs``: (i, j, table)."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]


def _bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)], 1)


def _cut(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """Best gain and place of a cut through bins with these sums."""
    left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, rest = slope.sum() - left, weight.sum() - heavy
    gain = np.where((heavy > least) & (rest > least),
                    left**2 / (heavy + 1) + right**2 / (rest + 1) - slope.sum()**2 / (weight.sum() + 1), 0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, least: float = 1.0) -> np.ndarray:
    """A tree of two levels over one feature's bins: the step it takes in each bin."""
    step = np.zeros(len(slope))
    gain, at = _cut(slope, weight, least)
    parts = [(0, at), (at, len(slope))] if gain > 0 else [(0, len(slope))]
    for lo, hi in parts:
        gain, at = _cut(slope[lo:hi], weight[lo:hi], least)
        for a, b in ([(lo, lo + at), (lo + at, hi)] if gain > 0 else [(lo, hi)]):
            step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A cut through the first feature, then one through the second on each side."""
    best, step = 0.0, np.zeros_like(slope)
    whole = slope.sum()**2 / (weight.sum() + 1)
    for at in range(1, len(slope)):
        now, gain = np.zeros_like(slope), -whole
        for part in (slice(0, at), slice(at, None)):
            s, w = slope[part].sum(0), weight[part].sum(0)
            more, cut = _cut(s, w, 1.0)
            gain += more + s.sum()**2 / (w.sum() + 1)
            for cols in ((slice(0, cut), slice(cut, None)) if more > 0 else (slice(None),)):
                now[part, cols] = s[cols].sum() / (w[cols].sum() + 1)
        if gain > best:
            best, step = gain, now
    return best, step


def train(x: np.ndarray, labels: list[int], bins: int = 32, rounds: int = 120, rate: float = 0.15,
          pairs: int = 4, pair_rounds: int = 25) -> AdditiveModel:
    """Boost one table for each feature, then tables for the ``pairs`` most useful pairs."""
    y = np.asarray(labels, float)
    prior = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(prior / (1 - prior)))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for j in range(x.shape[1])]
    tables = [np.zeros(len(e) + 1) for e in edges]
    if not 0 < y.sum() < len(y):
        return AdditiveModel(base, edges, tables, [])
    at, total = _bins(x, edges), np.full(len(y), base)

    def sums(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(key, y - p, size), np.bincount(key, p * (1 - p), size)

    for _ in range(rounds):
        for j, table in enumerate(tables):
            step = rate * _tree(*sums(at[:, j], len(table)))
            table += step
            total += step[at[:, j]]
    ranked = []
    for i, j in combinations(range(len(tables)), 2):
        shape = (len(tables[i]), len(tables[j]))
        slope, weight = sums(at[:, i] * shape[1] + at[:, j], shape[0] * shape[1])
        ranked.append((_pair_tree(slope.reshape(shape), weight.reshape(shape))[0], i, j))
    found = []
    for gain, i, j in sorted(ranked, reverse=True)[:pairs]:
        if gain > 0:
            found.append((i, j, np.zeros((len(tables[i]), len(tables[j])))))
    for _ in range(pair_rounds):
        for i, j, table in found:
            slope, weight = sums(at[:, i] * table.shape[1] + at[:, j], table.size)
            step = rate * _pair_tree(slope.reshape(table.shape), weight.reshape(table.shape))[1]
            table += step
            total += step[at[:, i], at[:, j]]
    return AdditiveModel(base, edges, tables, found)


def probability(model: AdditiveModel, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for rows of measures."""
    at, total = _bins(x, model.edges), np.full(len(x), model.base)
    for j, table in enumerate(model.tables):
        total += table[at[:, j]]
    for i, j, table in model.pairs:
        total += table[at[:, i], at[:, j]]
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score(documents: DataFrame, model: AdditiveModel) -> Column:
    """The probability of label 1 for the text column of ``documents``.

    The whole text counts. Null and empty texts are scored as texts whose
    measures are all zero.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability_of(text: pa.Array) -> pa.Array:
        return pa.array(probability(held.value, measures(text)))

    return probability_of(documents["text"])
