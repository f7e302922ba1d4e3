"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed two and three byte grams of its
letters. Each language's sample is clustered into a few centroids, since one
language has several kinds of text. The language of the centroid with the
largest cosine wins. A text further from its centroid than nearly all training
texts of that language were is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import grams

BITS = 12
_LETTERS = np.where((grams.LOWER >= 97) & (grams.LOWER <= 122) | (grams.LOWER >= 128), grams.LOWER, 32).astype(np.uint8)


@dataclass(frozen=True)
class CentroidModel:
    """``centroids``: unit vectors; ``names``: their languages; ``least``: cosine below which a text is rejected."""

    weights: np.ndarray
    centroids: np.ndarray
    names: list[str]
    least: np.ndarray


def gram_counts(column: pa.Array):
    """Yield (first row, counts of hashed grams by row) for blocks of rows."""
    for at, data, starts in grams.text_blocks(column):
        letters, number = _LETTERS[data], grams.row_numbers(starts)
        for lo in range(0, len(starts) - 1, 256):
            hi = min(lo + 256, len(starts) - 1)
            part, own = letters[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo]
            row = number[starts[lo]:starts[hi]] - lo
            counts = np.zeros((hi - lo) << BITS, np.float32)
            for n in (2, 3):
                gram, whole = grams.byte_grams(part, own, n)
                whole &= gram & np.uint64(0xFFFF) != np.uint64(0x2020)
                key = row << BITS | grams.buckets(gram + np.uint64(n), BITS)
                counts += np.bincount(key[whole], minlength=len(counts))
            yield at + lo, counts.reshape(hi - lo, -1)


def document_counts(documents: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each gram, over all documents."""
    def rows(batches):
        n, held = 0, np.zeros(1 << BITS, np.int64)
        for batch in batches:
            n += batch.num_rows
            for _, counts in gram_counts(batch.column(0)):
                held += (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << BITS)), pa.array(np.append(n, held))], ["gram", "n"])

    found = {r["gram"]: r["n"] for r in documents.select("text").mapInArrow(rows, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(1 << BITS)])


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from texts far from one another."""
    chosen = [x.mean(0)]
    for _ in range(min(k, len(x)) - 1):
        chosen.append(x[np.argmin((x @ np.array(chosen).T).max(1))])
    centres = np.array(chosen)
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        for j in range(len(centres)):
            if (near == j).any():
                centres[j] = x[near == j].mean(0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def train(texts: list[str], languages: list[str], documents_seen: int, documents_with: np.ndarray,
          per_language: int = 4, rejected_share: float = 0.001) -> CentroidModel:
    """Cluster each language's texts; ``rejected_share`` of them may lie beyond the rejection distance."""
    weights = np.log((1 + documents_seen) / (1 + documents_with)).astype(np.float32) + 1
    x = np.zeros((len(texts), 1 << BITS), np.float32)
    for at, counts in gram_counts(pa.array(texts, pa.large_string())):
        x[at:at + len(counts)] = _vectors(counts, weights)
    names, centres, least = [], [], []
    of = np.array(languages, dtype=object)
    for name in sorted(set(languages)):
        own = x[of == name]
        found = _clusters(own, per_language)
        limit = np.quantile((own @ found.T).max(1), rejected_share)
        names += [name] * len(found)
        centres.append(found)
        least += [limit] * len(found)
    return CentroidModel(weights, np.concatenate(centres) if centres else np.zeros((0, 1 << BITS), np.float32),
                         names, np.array(least))


def identify(documents: DataFrame, model: CentroidModel, unknown: str = "und") -> DataFrame:
    """One row (doc_id, lang_pred, score, rejected) for each document.

    ``score`` is the cosine with the winning centroid. Null texts, texts
    without any letter and all texts of a model without languages are
    ``unknown`` with score 0 and count as rejected.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        m = held.value
        names = np.array([*m.names, unknown], dtype=object)
        for batch in batches:
            best, cosine = np.full(batch.num_rows, len(m.names)), np.zeros(batch.num_rows)
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            if m.names:
                for at, counts in gram_counts(batch.column(1)):
                    near = _vectors(counts, m.weights) @ m.centroids.T
                    best[at:at + len(near)] = near.argmax(1)
                    cosine[at:at + len(near)] = near.max(1)
            best[~lettered], cosine[~lettered] = len(m.names), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.clip(cosine, 0, 1)),
                 pa.array(cosine < np.append(m.least, 1)[best])], ["doc_id", "lang_pred", "score", "rejected"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        rows, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
