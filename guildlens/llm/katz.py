"""A Katz backoff language model over words, trained and applied by Spark.

Counts of word n-grams are discounted after Good and Turing. What a context
loses that way goes to the words not seen after it, in proportion to their
probability after the next shorter context, so that the probabilities of all
words, an unknown word included, sum to exactly 1 in every context.

n-grams travel and are kept in blocks, binary columns with the values of many
n-grams each, dealt into buckets by the high bits of a hash. This takes a fraction
of the disk and time of a row for each.

The recursion over contexts is kept in the table as sums. The log-probability
of a word is that of the word alone, plus, for each longer context, the
context's backoff weight and, where the n-gram is known, a correction. Both
depend on one n-gram each, so a text's log-probability is the sum of one number
for each of its n-grams, whatever their order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import BATCH_BYTES, setting, stored, stored_meanwhile
from . import grams

END = np.uint64(1)
_FLUSH = 1 << 20
_BUCKET = 1 << 20
_TEXT = 1 << 19
_BATCH = str(4 << 20)  # bytes of text that a task holds at once
_KINDS = {"context": np.uint64, "lower": np.uint64, "gram": np.uint64, "n": np.int64, "shorter": np.float64,
          "doc": np.int32}
_COUNTS = ["context", "lower", "n", "shorter"]
_VALUES = ["gram", "n", "value", "base"]
_SUMS = ["tokens", "known", "base_sum", "value_sum"]


@dataclass(frozen=True)
class KatzModel:
    """``table``: blocks (bucket, gram, n, value, base) of n-grams; one that is a context too has a second
    entry, and the values add up. ``levels``: how many entries have a count of 2 ** (level / 8) or more,
    up to the next level; ``tokens``, ``vocabulary``: of the training texts; ``unknown``: log10
    probability of an unknown word without context."""

    table: DataFrame
    levels: dict[int, int]
    order: int
    tokens: int
    vocabulary: int
    unknown: float


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each row, and each row's first position."""
    hashes, first = grams.word_hashes(data, starts)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _longer(gram: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``gram``, n-grams of length n - 1) whose successor is in the same row, and each row's share."""
    ends = np.zeros(len(gram), bool)
    sizes = np.maximum(np.diff(first) - (n - 2), 0)
    ends[np.cumsum(sizes)[sizes > 0] - 1] = True
    return np.flatnonzero(~ends), np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))])


def _blocks(cuts: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """Binary columns with the values between these positions in each row."""
    found = {}
    for name, x in columns.items():
        x = np.ascontiguousarray(x, _KINDS.get(name, np.float64))
        found[name] = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
            None, pa.py_buffer((np.asarray(cuts) * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
    return found


def _values(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """The values of all rows of a binary column."""
    column = batch.column(name)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.dtype(_KINDS.get(name, np.float64))
    if not len(column):
        return np.zeros(0, kind)
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(column.buffers()[2] or b"", kind, (ends[-1] - ends[0]) // kind.itemsize, ends[0])


def _schema(names: list[str]) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _dealt(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """A row for each bucket of the sorted ``keys``, with its part of each column."""
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    cuts = np.append(np.searchsorted(keys, edges), len(keys))
    used = np.flatnonzero(np.diff(cuts))
    return {"bucket": pa.array(used.astype(np.int32))} | _blocks(np.append(cuts[used], len(keys)), columns)


def _bits(tokens: int) -> int:
    return max(4, math.ceil(math.log2(tokens / _BUCKET + 1)))


def _places(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``keys`` may hold each asked one, and whether they do."""
    if not len(keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return place, keys[place] == asked


def _starts(x: np.ndarray) -> np.ndarray:
    """First positions of equal neighbours."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])[:len(x)])


def _added(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Each n-gram of the parts (context, lower, n, shorter) once, its counts added, sorted by context."""
    context, lower, n, shorter = (np.concatenate(x) for x in zip(*parts, strict=True))
    if not len(context):
        return [context, lower, n, shorter]
    key = grams.join_hashes(context, lower)
    order = np.argsort(key)
    first = _starts(key[order])
    n, shorter, at = np.add.reduceat(n[order], first), np.maximum.reduceat(shorter[order], first), order[first]
    by = np.argsort(context[at])
    return [context[at[by]], lower[at[by]], n[by], shorter[by]]


def count_words(documents: DataFrame) -> DataFrame:
    """(gram, n): how often each word occurs, end marks included."""
    def counted(waiting):
        gram, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "n": n})

    def rows(batches):
        waiting = []
        for batch in batches:
            for _, data, starts in grams.text_blocks(batch.column(0), _TEXT):
                waiting.append(_words(data, starts)[0])
                if sum(map(len, waiting)) >= _FLUSH:
                    yield counted(waiting)
                    waiting = []
        if waiting:
            yield counted(waiting)

    return documents.select("text").mapInArrow(rows, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_grams(documents: DataFrame, length: int, bits: int, low: DataFrame | None, top: np.ndarray) -> DataFrame:
    """Blocks (context, lower, n, shorter) of all n-grams of this length, those of one context in one row.

    ``context`` is the n-gram without its last word, ``lower`` the one without
    its first. ``shorter`` is the log-probability of ``lower`` from the table
    ``low``, if there is one, and minus infinity for those in ``top``.
    """
    held = documents.sparkSession.sparkContext.broadcast(top)

    def pairs(batches):
        for batch in batches:
            for _, data, starts in grams.text_blocks(batch.column(0), _TEXT):
                gram, first = _words(data, starts)
                for k in range(2, length + 1):
                    at, _ = _longer(gram, first, k)
                    context, lower = gram[at], gram[at + 1]
                    if k < length:
                        gram = grams.join_hashes(context, lower)
                yield context, lower

    def row(found):
        return pa.RecordBatch.from_pydict(_dealt(found[0], bits, dict(zip(_COUNTS, found, strict=True))))

    def counted(waiting):
        context, lower = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting.clear()
        key = grams.join_hashes(context, lower)
        order = np.argsort(key)
        first = _starts(key[order])
        n, at = np.diff(np.append(first, len(key))), order[first]
        by = np.argsort(context[at])
        return row([context[at[by]], lower[at[by]], n[by], np.full(len(at), -np.inf)])

    def every(batches):
        waiting, size = [], 0
        for pair in pairs(batches):
            waiting.append(pair)
            size += len(pair[0])
            if size >= _FLUSH:
                yield counted(waiting)
                size = 0
        if waiting:
            yield counted(waiting)

    def rare(batches):
        for context, lower in pairs(batches):
            _, hit = _places(held.value, lower)
            yield pa.RecordBatch.from_pydict({"context": context[~hit].view(np.int64), "gram": lower[~hit].view(np.int64)})

    def known(batches):
        waiting = []
        for batch in batches:
            context, lower = (batch.column(k).to_numpy().view(np.uint64) for k in ("context", "gram"))
            waiting.append([context, lower, np.zeros(len(context), np.int64), batch.column("p").to_numpy()])
            if len(waiting) >= 32:
                yield row(_added(waiting))
                waiting = []
        if waiting:
            yield row(_added(waiting))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, waiting, size = [], [], 0
        for batch in batches:
            waiting.append([_values(batch, k) for k in _COUNTS])
            size += len(waiting[-1][0])
            if size > 2 * _BUCKET + sum(len(x[0]) for x in whole):  # a very common context
                whole, waiting, size = [_added(whole + waiting)], [], 0
        context, *_ = found = _added(whole + waiting)
        steps = np.arange(0, len(context), 1 << 17)
        cuts = np.append(np.unique(np.searchsorted(context, context[steps])), len(context))
        yield pa.RecordBatch.from_pydict(_blocks(cuts, dict(zip(_COUNTS, found, strict=True))))

    texts, kind = documents.select("text"), f"bucket int, {_schema(_COUNTS)}"
    found = texts.mapInArrow(every, kind)
    if low is not None:
        found = found.unionByName(texts.mapInArrow(rare, "context long, gram long").join(low.select("gram", "p"), "gram")
                                  .mapInArrow(known, kind))
    return found.groupBy("bucket").applyInArrow(merged, _schema(_COUNTS))


def discounts(seen: dict[int, int], most: int) -> list[float]:
    """Factors for counts 1 to ``most`` from how many n-grams were seen r times.

    Good-Turing after Katz, where the numbers allow it; for small or odd
    inputs, a constant is taken off each count instead.
    """
    one, two, last = seen.get(1, 0), seen.get(2, 0), seen.get(most + 1, 0)
    off = one / (one + 2 * two) if one and two else 0.5
    found = []
    for r in range(1, most + 1):
        d = 0.0
        common = (most + 1) * last / one if one else 1.0
        if seen.get(r) and common < 1:
            d = ((r + 1) * seen.get(r + 1, 0) / seen[r] / r - common) / (1 - common)
        found.append(d if 0 < d < 1 else 1 - off / r)
    return found


def _discounted(n: Column, factors: list[float]) -> Column:
    return n * F.coalesce(F.get(F.array(*map(F.lit, factors)), (n - 1).cast("int")), F.lit(1.0))


def _weighed(counts: DataFrame, factors: list[float], least: int, top: pa.Table) -> Callable[[Iterator], Iterator]:
    """A function from batches of ``counts`` to (gram, n, p, value) of n-grams, and of their contexts without p."""
    held = counts.sparkSession.sparkContext.broadcast([top["gram"].to_numpy(), top["p"].to_numpy()])

    def weigh(batches):
        keys, p_of = held.value
        factor = np.append(factors, 1.0)
        for batch in batches:
            for i in range(len(batch)):
                context, lower, n, shorter = (_values(batch.slice(i, 1), k) for k in _COUNTS)
                first = _starts(context)
                if not len(first):
                    continue
                frequent = np.isinf(shorter) & (len(keys) > 0)
                shorter = shorter.copy()
                shorter[frequent] = p_of[_places(keys, lower[frequent])[0]]
                use = n >= least
                kept = np.where(use, n * factor[np.minimum(n - 1, len(factors))], 0)
                own, total = np.add.reduceat(kept, first), np.add.reduceat(n, first)
                seen = np.add.reduceat(np.where(use, 10.0 ** shorter, 0), first)
                left = np.maximum(total - own, 0.5)
                whole = own + left
                backoff = np.log10(left / whole) - np.log10(np.maximum(1 - seen, 1e-12))
                of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(context))))[use]
                p = np.log10(kept[use] / whole[of])
                yield grams.join_hashes(context[use], lower[use]), n[use], p, p - backoff[of] - shorter[use]
                some = own > 0
                yield context[first][some], total[some], None, backoff[some]

    return weigh


def _model_blocks(parts: Iterator[tuple], bits: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the model from many (gram, n, value, base)."""
    waiting, size = [], 0

    def row():
        found = [np.concatenate(x) for x in zip(*waiting, strict=True)]
        by = np.argsort(found[0])
        return pa.RecordBatch.from_pydict(_dealt(found[0][by], bits, {k: x[by] for k, x in zip(_VALUES, found, strict=True)}))

    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size >= _FLUSH:
            yield row()
            waiting, size = [], 0
    if waiting:
        yield row()


def _level(n: Column) -> Column:
    return F.floor(F.log2(n) * 8)


def _least(levels: dict[int, int], most: int) -> float:
    """A count that ``most`` n-grams reach at the most."""
    total, least = 0, math.inf
    for level in sorted(levels, reverse=True):
        total += levels[level]
        if total > most:
            break
        least = 2 ** (level / 8) - 1e-6
    return least


def _tallies(counts: DataFrame, most: int) -> tuple[dict[int, int], dict[int, int], dict[int, int]]:
    """From rows (n, grams): n-grams by count up to ``most``, by level, and occurrences by count up to ``most``."""
    seen, levels, totals = {}, {}, {}
    for r in counts.groupBy(F.least("n", F.lit(most)).alias("n"), _level(F.col("n")).alias("level")).agg(
            F.sum("grams").alias("grams"), F.sum(F.col("grams") * F.col("n")).alias("total")).collect():
        seen[r["n"]] = seen.get(r["n"], 0) + r["grams"]
        totals[r["n"]] = totals.get(r["n"], 0) + r["total"]
        levels[r["level"]] = levels.get(r["level"], 0) + r["grams"]
    return seen, levels, totals


def _count_counts(batches):
    for batch in batches:
        n, often = np.unique(_values(batch, "n"), return_counts=True)
        yield pa.RecordBatch.from_pydict({"n": n, "grams": often})


def train(documents: DataFrame, order: int = 2, least: int = 1, most_discounted: int = 5, frequent: int = 1 << 19) -> KatzModel:
    """Learn from the text column of all ``documents``; a null text counts as an empty one.

    n-grams of two and more words enter the table when seen ``least`` times;
    rarer ones count for the discounts, and their share goes to the backoff.
    A context keeps at least half a count for words not seen after it. The
    probabilities of the most common n-grams, ``frequent`` at the most, are
    sent to all tasks; others are joined with the n-grams that need them.
    """
    with (setting(documents.sparkSession, BATCH_BYTES, _BATCH),
          stored_meanwhile(count_words(documents), "word-counts") as words):
        return _trained(documents, words, order, least, most_discounted, frequent)


def _trained(documents: DataFrame, words: DataFrame, order: int, least: int, most_discounted: int, frequent: int) -> KatzModel:
    seen, levels, totals = _tallies(words.withColumn("grams", F.lit(1)), most_discounted + 2)
    factors = discounts(seen, most_discounted)
    tokens, vocabulary = sum(totals.values()), sum(seen.values())
    kept = sum(t * (factors[n - 1] if n <= most_discounted else 1) for n, t in totals.items())
    left, bits = max(tokens - kept, 0.5), _bits(tokens)
    low = words.select("gram", "n", F.log10(_discounted(F.col("n"), factors) / F.lit(kept + left)).alias("p"))
    kind, every = f"bucket int, {_schema(_VALUES)}", dict(levels)

    def single(batches):
        parts = ([batch.column(k).to_numpy() for k in ("gram", "n", "p")] for batch in batches)
        return _model_blocks(((gram.view(np.uint64), n, p, np.log10(n + 1)) for gram, n, p in parts), bits)

    tables, first = [], low
    for length in range(2, order + 1):
        top = low.filter(F.col("n") >= _least(levels, frequent)).select("gram", "p").toArrow()
        keys = top["gram"].to_numpy().view(np.uint64)
        by = np.argsort(keys)
        top = pa.table({"gram": keys[by], "p": top["p"].to_numpy()[by]})
        rest = low if len(top) < sum(levels.values()) else None
        with stored_meanwhile(count_grams(documents, length, bits, rest, keys[by]), "ngram-counts") as counts:
            seen, levels, _ = _tallies(counts.select("n").mapInArrow(_count_counts, "n long, grams long"), most_discounted + 2)
            weigh = _weighed(counts, discounts(seen, most_discounted), least, top)

            def blocks(batches, weigh=weigh):
                return _model_blocks(((gram, n, value, np.zeros(len(n))) for gram, n, _, value in weigh(batches)), bits)

            def rows(batches, weigh=weigh):
                for gram, n, p, _ in weigh(batches):
                    if p is not None:
                        yield pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "n": n, "p": p})

            tables.append(stored(counts.mapInArrow(blocks, kind), "ngram-model"))
            if length < order:
                low = stored(counts.mapInArrow(rows, "gram long, n long, p double"), "ngram-probabilities")
        levels = {k: v for k, v in levels.items() if 2 ** ((k + 1) / 8) > least}
        for k, v in levels.items():
            every[k] = every.get(k, 0) + 2 * v
    table = stored(first.mapInArrow(single, kind), "ngram-model")
    for other in tables:
        table = table.unionByName(other)
    return KatzModel(table, every, order, tokens, vocabulary, math.log10(left / (kept + left)))


def _entries(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """(gram, value, base), sorted, with the values of an n-gram's entries added up."""
    gram = _values(batch, "gram")
    by = np.argsort(gram)
    first = _starts(gram[by])
    return [gram[by][first]] + [np.add.reduceat(_values(batch, k)[by], first) if len(first) else np.zeros(0)
                                for k in ("value", "base")]


def _most_frequent(model: KatzModel, most: int) -> list[np.ndarray]:
    """Entries of the most frequent n-grams."""
    least = _least(model.levels, most)

    def rows(batches):
        for batch in batches:
            use = _values(batch, "n") >= least
            yield pa.RecordBatch.from_pydict(_blocks(np.array([0, use.sum()]), {k: _values(batch, k)[use] for k in ("gram", "value", "base")}))

    return _entries(model.table.select(_VALUES).mapInArrow(rows, _schema(["gram", "value", "base"])).toArrow())


def score(documents: DataFrame, model: KatzModel, frequent: int = 1 << 19, parts: int = 3) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for the whole text of each document.

    A null or empty text consists of its end mark. Rows that share an id are
    scored as one document. ``base_score`` is that of single words with one
    added to each count. The most frequent n-grams, a table of ``frequent`` rows
    at the most, are looked up where the text is read, so no hot n-gram is
    shuffled; all others meet the model in buckets. The buckets come in ``parts``,
    one after the other, which divides the disk that shuffles need.
    """
    held = documents.sparkSession.sparkContext.broadcast(_most_frequent(model, frequent))
    order, bits = model.order, _bits(model.tokens)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def asked(batches, k):
        keys, values, bases = held.value
        low, high = (np.uint64(-(-(i << bits) // parts) << (64 - bits)) if i < parts else None for i in (k, k + 1))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, data, starts in grams.text_blocks(batch.column(1)):
                gram, first = _words(data, starts)
                size = len(starts) - 1
                own = [np.diff(first) if k == 0 else np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size)]
                tail, tail_rows = [], []
                for length in range(1, order + 1):
                    if length > 1:
                        pairs, share = _longer(gram, first, length)
                        gram = grams.join_hashes(gram[pairs], gram[pairs + 1])
                    else:
                        share = first
                    use = gram >= low if high is None else (gram >= low) & (gram < high)
                    row, some = grams.row_numbers(share)[use], gram[use]
                    place, hit = _places(keys, some)
                    found, of = place[hit], row[hit]
                    for i, x in enumerate((bases[found] > 0, bases[found], values[found]), 1):
                        own[i] += np.bincount(of, x, size)
                    tail.append(some[~hit])
                    tail_rows.append(row[~hit])
                tail, tail_rows = np.concatenate(tail), np.concatenate(tail_rows)
                by = np.argsort(tail)
                found = _dealt(tail[by], bits, {"doc": tail_rows[by], "gram": tail[by]})
                n, ids = len(found["bucket"]), batch.column(0).slice(at, size)
                yield pa.RecordBatch.from_pydict(found | {
                    "block": np.full(n, block), "ids": pa.nulls(n, pa.list_(ids.type))} | {k: pa.nulls(n, pa.binary()) for k in _SUMS})
                # What is known of the documents already goes along, to any bucket.
                ends = np.array([0, size])
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array([block % (1 << bits)], pa.int32())} | _blocks(ends, {"doc": np.arange(size)}) | {
                        "gram": pa.nulls(1, pa.binary()), "block": [block],
                        "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)} | _blocks(ends, dict(zip(_SUMS, own, strict=True))))
                block += 1

    def met(asked: pa.Table, known: pa.Table) -> pa.Table:
        own = asked.filter(asked["ids"].is_valid()).select(["block", "ids", "doc", *_SUMS])
        asked = asked.filter(asked["ids"].is_null())
        keys, value, base = _entries(known)
        row = np.repeat(np.arange(len(asked)), pc.binary_length(asked["doc"]).to_numpy() // 4)
        place, hit = _places(keys, _values(asked, "gram"))
        place = place[hit]
        to, of = np.unique(row[hit] << 32 | _values(asked, "doc")[hit], return_inverse=True)
        sums = [np.zeros(len(to))] + [np.bincount(of, x, len(to)) for x in (base[place] > 0, base[place], value[place])]
        found = _blocks(np.searchsorted(to >> 32, np.arange(len(asked) + 1)),
                        {"doc": to & 0xFFFFFFFF} | dict(zip(_SUMS, sums, strict=True)))
        return pa.concat_tables([own, pa.table(
            {"block": asked["block"], "ids": pa.nulls(len(asked), own["ids"].type)} | found).cast(own.schema)])

    def added(rows: pa.Table) -> pa.Table:
        ids, doc = rows["ids"].combine_chunks().flatten(), _values(rows, "doc")
        return pa.table({"doc_id": ids} | {k: np.bincount(doc, _values(rows, k), len(ids)) for k in _SUMS})

    known = model.table.select("bucket", "gram", "value", "base")
    found = None
    for k in range(parts):
        rows = documents.select("doc_id", "text").mapInArrow(
            partial(asked, k=k), f"bucket int, doc binary, gram binary, block long, ids array<{kind}>, {_schema(_SUMS)}")
        scored = (rows.groupBy("bucket").cogroup(known.filter(F.floor(F.col("bucket") * parts / 2**bits) == k).groupBy("bucket"))
                  .applyInArrow(met, f"block long, ids array<{kind}>, doc binary, {_schema(_SUMS)}")
                  .groupBy("block").applyInArrow(added, f"doc_id {kind}, " + ", ".join(f"{k} double" for k in _SUMS)))
        with setting(documents.sparkSession, BATCH_BYTES, _BATCH):
            scored = stored(scored, "text-scores")
        found = found.unionByName(scored) if found else scored
    found = found.groupBy("doc_id").agg(*(F.sum(k).alias(k) for k in _SUMS))
    n_tokens, n_known = F.col("tokens").cast("long"), F.col("known").cast("long")
    return found.select(
        "doc_id", n_tokens.alias("n_tokens"), n_known.alias("n_known"),
        (F.col("base_sum") - n_tokens * math.log10(model.tokens + model.vocabulary + 1)).alias("base_score"),
        (F.col("value_sum") + (n_tokens - n_known) * model.unknown).alias("score"))
