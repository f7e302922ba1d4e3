"""Approximate nearest neighbours by counting collisions in sorted projections.

Every vector is projected on random lines; for each line, a block of vectors
keeps its projections in a sorted array. A query opens a window around its own
projection in every array. Widening all windows together stands for hashing
again with a larger radius, without new hash tables. A vector that lies in
enough windows is verified with its true inner product. A query is done when
its k-th best vector lies within the radius that the windows cover: vectors
that near have been in enough windows with high probability. No number of
candidates is fixed in advance. The first radius comes from the queries before.

Inner products become distances on the unit sphere: vectors are divided by the
largest norm and get one more component that fills them up to length 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 128
SLACK = 1.3  # standard deviations below the expected collisions at the radius


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector without null components, as (vec_id, embedding)."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .filter(~bad & F.exists("embedding", lambda x: x != 0)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["embedding"].combine_chunks()
    return table["vec_id"].to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)


def in_many(sets: np.ndarray, least: int) -> np.ndarray:
    """The bit set of places that lie in at least `least` of the bit sets (one a row).

    Adds the bits of all places at once, one binary digit after the other.
    """
    digits = len(sets).bit_length()
    start = 2**digits - least  # so that sums overflow exactly from `least` on
    for digit in range(digits):
        if start >> digit & 1:
            sets = np.concatenate([sets, np.full((1, sets.shape[1]), ~np.uint64(0))])
        carried = [sets[:0]]
        while len(sets) > 2:
            third = len(sets) // 3
            x, y, z = sets[:third], sets[third:2 * third], sets[2 * third:3 * third]
            differ = x ^ y
            carried.append(x & y | differ & z)
            sets = np.concatenate([differ ^ z, sets[3 * third:]])
        if len(sets) == 2:
            carried.append(sets[:1] & sets[1:])
        sets = np.concatenate(carried)
    return np.bitwise_or.reduce(sets, axis=0)


class SortedLines:
    """Projections of a block's vectors in sorted arrays, cut into steps of equal length.

    For each step, the vectors up to it are kept as a bit set. A window is the
    difference of two of them, so its size doesn't matter for the time it takes.
    """

    def __init__(self, placed: np.ndarray, steps: int = 128):
        lines, n = placed.shape
        order = np.argsort(placed, axis=1)
        starts = np.arange(0, n, max(64, -(-n // steps)))
        self.n, self.starts = n, np.take_along_axis(placed, order[:, starts], 1)
        upto = np.zeros((lines, len(starts) + 1, -(-n // 64) * 8), np.uint8)
        for line in range(lines):
            seen = np.zeros(upto.shape[2] * 8, bool)
            for step, ids in enumerate(np.split(order[line], starts[1:])):
                seen[ids] = True
                upto[line, step + 1] = np.packbits(seen, bitorder="little")
        self.upto = upto.view(np.uint64)

    def collisions(self, centres: np.ndarray, radius: float, least: int) -> np.ndarray:
        """Places of the vectors that lie within the radius of the centre on at least `least` lines."""
        low = np.maximum((self.starts <= (centres - radius)[:, None]).sum(1) - 1, 0)
        high = (self.starts <= (centres + radius)[:, None]).sum(1)
        line = np.arange(len(centres))
        near = in_many(self.upto[line, high] ^ self.upto[line, low], least)
        return np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little", count=self.n))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 norm: float, lines: int = LINES, seed: int = 11) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and inner products of its k best vectors found in this block."""
    unit = vectors / norm
    filler = np.sqrt(np.maximum(1 - (unit * unit).sum(1), 0))
    lengths = np.linalg.norm(queries, axis=1)
    random = np.random.Generator(np.random.PCG64(seed)).normal(size=(vectors.shape[1] + 1, lines))
    index = SortedLines((unit @ random[:-1] + filler[:, None] * random[-1]).T.copy())
    centres = (queries / lengths[:, None]) @ random[:-1]
    chance = 0.6827  # of a collision at exactly the radius
    least = int(lines * chance - SLACK * np.sqrt(lines * chance * (1 - chance)))
    found, ends = [], [1.0]
    for q, query in enumerate(queries):
        checked = ids == query_ids[q]
        score = np.full(len(ids), -np.inf)
        radius = max(0.1, 0.93 * float(np.median(ends[-15:])))  # most queries end near the radius of others
        while True:
            near = index.collisions(centres[q], radius, least) if radius < 2 else np.arange(len(ids))
            near = near[~checked[near]]
            checked[near] = True
            score[near] = (vectors[near] * query).sum(1)
            known = np.flatnonzero(score > -np.inf)
            reach = 2.0  # the largest distance on the sphere
            if len(known) >= k:
                worst = np.partition(score[known], len(known) - k)[len(known) - k] / (norm * lengths[q])
                reach = np.sqrt(max(2 - 2 * worst, 0))
            if radius >= reach:
                break
            radius = min(radius * 1.15, reach) if reach < 2 else radius * 1.15
        ends.append(reach)
        top = known[np.lexsort((ids[known], -score[known]))][:k]
        found.append((ids[top], score[top]))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 16_384,
            query_rows: int = 50_000) -> DataFrame:
    """The k vectors with the largest inner product for each query, as (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding, all of one length. A vector with
    the query's own id is no candidate. Null, zero and non-finite vectors take
    no part. Ties go to the smaller id, and a query has fewer rows when there
    are fewer candidates. Every vector is indexed. Blocks of vectors meet
    blocks of queries, so a task holds block_rows vectors and query_rows
    queries however large the tables are.
    """
    vectors, queries = usable(vectors), usable(queries)
    rows, norm = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda s, x: s + x * x)))).first()
    blocks = max(1, -(-rows // block_rows))
    asked = max(1, -(-queries.count() // query_rows))
    number = F.xxhash64("vec_id")
    left = vectors.withColumn("b", F.pmod(number, F.lit(blocks))).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(asked - 1)).cast("array<long>")))
    right = queries.withColumn("q", F.pmod(number, F.lit(asked))).withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def block(own: pa.Table, asking: pa.Table) -> pa.Table:
        hits = []
        if len(own) and len(asking):
            names, wanted = _matrix(asking)
            hits = list(zip(names, search_block(*_matrix(own), names, wanted, k, norm), strict=True))
        return pa.table({
            "query_id": pa.array(np.concatenate([np.full(len(i), q) for q, (i, _) in hits] or [[]]), pa.int64()),
            "vec_id": pa.array(np.concatenate([i for _, (i, _) in hits] or [[]]), pa.int64()),
            "score": pa.array(np.concatenate([s for _, (_, s) in hits] or [[]]), pa.float64())})

    found = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInArrow(
        block, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
