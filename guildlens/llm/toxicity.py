"""Toxicity scores from subword embeddings.

A text is the bag of its words and their 3 to 5 character n-grams, hashed into
buckets. Each bucket has an embedding; their average feeds a linear softmax.
Embeddings and softmax are trained together in numpy on a bounded sample of
labelled texts. A misspelt insult never seen in training still shares most of
its n-grams with the known spelling.

The model is linear after the average, so scoring adds up one number for each
bucket: the product of its embedding with the softmax weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import grams

BITS = 18
SIZES = (3, 4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """``margins``: what each bucket adds to the log-odds of label 1; ``bias``: of an empty text."""

    margins: np.ndarray
    bias: float


def _features(data: np.ndarray, starts: np.ndarray):
    """Yield (row, bucket) of all words, then of all n-grams of each size."""
    hashes, rows = grams.word_hashes(data, starts)
    yield np.repeat(np.arange(len(rows) - 1), np.diff(rows)), grams.buckets(hashes, BITS)
    lower = grams.LOWER[data]
    space = np.zeros(len(data) + max(SIZES), bool)
    space[:len(data)] = grams.SPACE[data]
    number = grams.row_numbers(starts)
    inner = np.ones(len(data), bool)
    for n in range(3, max(SIZES) + 1):
        inner &= ~space[n - 2:n - 2 + len(data)]
        if n in SIZES:
            gram, whole = grams.byte_grams(lower, starts, n)
            at = np.flatnonzero(inner & whole)
            yield number[at], grams.buckets(gram[at] + np.uint64(n), BITS)


def _bags(texts: list[str]):
    """Yield buckets, their share of the text and the text's number, for blocks of texts."""
    for at, data, starts in grams.text_blocks(pa.array(texts, pa.large_string()), 1 << 18):
        row, bucket = (np.concatenate(x) for x in zip(*_features(data, starts), strict=True))
        key, count = np.unique(row << BITS | bucket, return_counts=True)
        total = np.bincount(row, minlength=len(starts) - 1)
        yield ((key & (1 << BITS) - 1).astype(np.int32), (count / total[key >> BITS]).astype(np.float32),
               (at + (key >> BITS)).astype(np.int32))


def train(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 8, batch: int = 256,
          rate: float = 0.1, least_z: float = 5.0,
          least_link: float = 0.12, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax jointly by normalised gradient steps with momentum.

    Each bucket's share of a text is divided by its deviation over the texts,
    so that a few toxic words in a long text can outweigh the rest. Buckets stay
    neutral unless the shares of texts with them differ between the labels by
    ``least_z`` standard errors, and correlate with the label by ``least_link``; the others only help to learn texts by heart.
    Without both labels or any such bucket, every text gets the share of label 1.
    """
    y = np.asarray(labels, dtype=np.int64)
    prior = (y.sum() + 0.5) / (len(y) + 1)
    neutral = ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior))))
    if len(set(y.tolist())) < 2:
        return neutral
    random = np.random.Generator(np.random.PCG64(seed))
    size = np.bincount(y)
    held = np.zeros((2, 1 << BITS))
    for ids, _, owners in _bags(texts):
        for k in (0, 1):
            held[k] += np.bincount(ids[y[owners] == k], minlength=1 << BITS)
    part = (held[0] + held[1] + 1) / (len(y) + 2)
    z = (held[1] / size[1] - held[0] / size[0]) / np.sqrt(part * (1 - part) * (1 / size[0] + 1 / size[1]))
    telling = np.abs(z) >= max(least_z, least_link * np.sqrt(len(y)))
    if not telling.any():
        return neutral
    # The texts are read again, so that only telling buckets are ever held for all of them.
    ids, shares, owners = (np.concatenate(x) for x in zip(
        *([x[telling[bag[0]]] for x in bag] for bag in _bags(texts)), strict=True))
    mean = np.bincount(ids, shares, 1 << BITS) / len(y)
    spread = np.sqrt(np.maximum(np.bincount(ids, shares * shares, 1 << BITS) / len(y) - mean**2, 1e-12))
    shares = (shares / spread[ids] / np.sqrt(telling.sum())).astype(np.float32)
    first = np.searchsorted(owners, np.arange(len(y) + 1))
    params = [random.normal(0, 1e-3, (1 << BITS, dim)).astype(np.float32),
              random.normal(0, 0.5, (dim, 2)).astype(np.float32),
              np.array([0, np.log(prior / (1 - prior))], np.float32)]
    moved, size = [np.zeros_like(p) for p in params], [0.0] * 3
    step, steps = 0, epochs * -(-len(y) // batch)
    for _ in range(epochs):
        order = random.permutation(len(y))
        for lo in range(0, len(y), batch):
            docs = order[lo:lo + batch]
            at = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            row = np.repeat(np.arange(len(docs)), first[docs + 1] - first[docs])
            embed, out, bias = params
            folded = embed @ out
            logit = np.stack([np.bincount(row, shares[at] * folded[ids[at], k], len(docs)) for k in (0, 1)], 1) + bias
            p = np.exp(logit - logit.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(docs)), y[docs]] -= 1
            error = p / len(docs)
            pull = np.stack([np.bincount(ids[at], shares[at] * error[row, k], 1 << BITS)
                             for k in (0, 1)], 1).astype(np.float32)
            slopes = [pull @ out.T, embed.T @ pull, error.sum(0).astype(np.float32)]
            step += 1
            for i, slope in enumerate(slopes):
                size[i] = max(size[i], float(np.sqrt((slope * slope).sum() / (telling.sum() * dim if i == 0 else slope.size))))
                moved[i] = 0.9 * moved[i] + slope
                params[i] = params[i] - rate * (1 - (step - 1) / steps) * moved[i] / (size[i] + 1e-12)
    embed, out, bias = params
    margins = np.where(telling, embed @ (out[:, 1] - out[:, 0]) / spread / np.sqrt(telling.sum()), 0)
    return ToxicityModel(margins.astype(np.float32), float(bias[1] - bias[0]))


def log_odds(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Log-odds of label 1 for each row of a string column."""
    result = np.full(len(column), model.bias)
    for at, data, starts in grams.text_blocks(column):
        rows = len(starts) - 1
        total, count = np.zeros(rows), np.zeros(rows)
        for row, bucket in _features(data, starts):
            total += np.bincount(row, model.margins[bucket], rows)
            count += np.bincount(row, minlength=rows)
        result[at:at + rows] += total / np.maximum(count, 1)
    return result


def score(documents: DataFrame, model: ToxicityModel) -> Column:
    """The probability of label 1 for the text column of ``documents``.

    The whole text counts. A null or empty text gets the model's bias.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability_of(text: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(log_odds(held.value, text), -500, 500))))

    return probability_of(documents["text"])
