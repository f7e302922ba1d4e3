"""Documents linked by the Jaccard similarity of their word shingles, without comparing all pairs.

Documents with equal shingle sets form one class and are compared once. If two
classes are similar enough, few shingles of either can be missing in the other;
so a class with more shingles of its own than that has no partner. This is
settled on a third of all shingles, and takes most documents out. For the others,
candidates must share one of their first shingles under every one of several
global orders, all of which put rare shingles first. Only then are sets compared.

Groups of near copies are first linked to the member with the fewest shingles of
its own. Further pairs are compared only where they would join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import stored
from . import grams

PLACE_BITS = 24


def shingle_sets(column: pa.Array, words: int = 5):
    """Yield the sorted, distinct shingle hashes of each text.

    A text of fewer than ``words`` words has one shingle, all its words; an
    empty or null text has none.
    """
    for _, data, starts in grams.text_blocks(column):
        hashes, first = grams.word_hashes(data, starts)
        runs = [hashes]
        for n in range(1, words):
            runs.append(grams.join_hashes(runs[-1][:-1], hashes[n:]))
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            n = min(hi - lo, words)
            yield np.unique(runs[n - 1][lo:hi - n + 1]) if n else runs[0][:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(grams.mix(grams.mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _classes(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, class, size) for each document; class is a hash of the shingle set."""
    def rows(batches):
        for batch in batches:
            found = [(_set_id(s), len(s)) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [])))],
                ["doc_id", "class", "size"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, class long, size long")


def _batches(found: Iterator[tuple[int, np.ndarray]], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """(class, shingle) for pairs of a class and its shingles, in batches of about ``most`` rows."""
    ids, parts, size = [], [], 0
    for own, shingles in found:
        ids.append(np.full(len(shingles), own))
        parts.append(shingles)
        size += len(shingles)
        if size >= most:
            yield _batch(ids, parts)
            ids, parts, size = [], [], 0
    if parts:
        yield _batch(ids, parts)


def _batch(ids: list[np.ndarray], parts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(parts).view(np.int64))], ["class", "shingle"])


def _own_third(documents: DataFrame, words: int) -> DataFrame:
    """(class, shingle) for the shingles of each document whose hash is divisible by 3."""
    def rows(batches):
        for batch in batches:
            yield from _batches((_set_id(s), s[s % np.uint64(3) == 0]) for s in shingle_sets(batch.column(0), words))

    return documents.select("text").mapInArrow(rows, "class long, shingle long")


def _chosen(documents: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """(class, shingle) for the documents and classes in ``chosen`` (doc_id, class).

    A bitmap of fixed size, 2 MB, drops most other documents before the join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << PLACE_BITS)) + 1  # Spark's bitmaps number their bits from 1
    bits = chosen.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = (documents.select("doc_id", "text", F.bitmap_bucket_number(place).alias("bucket"))
             .join(F.broadcast(bits), "bucket").filter(F.getbit(byte, (at % 8).cast("int")) == 1))

    def rows(batches):
        for batch in batches:
            sets = zip(batch.column(1).to_numpy(), shingle_sets(batch.column(0), words), strict=True)
            yield from _batches((own, s) for own, s in sets if len(s) and _set_id(s) == own)

    return (maybe.select("doc_id", "text").join(chosen.select("doc_id", "class"), "doc_id")
            .select("text", "class").mapInArrow(rows, "class long, shingle long"))


def _enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``shared`` common shingles make sets of sizes a and b similar enough."""
    return (100 + percent) * shared >= percent * (a + b)


def _sides(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return (pairs.join(sets.select(*(F.col(c).alias(f"{c}_a") for c in sets.columns)), F.col("a") == F.col("class_a"))
            .join(sets.select(*(F.col(c).alias(f"{c}_b") for c in sets.columns)), F.col("b") == F.col("class_b")))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share first shingles under every order and are similar enough."""
    both = _sides(pairs, sets)
    for order in ("first_0", "first_1", "first_2"):
        both = both.filter(F.arrays_overlap(f"{order}_a", f"{order}_b"))
    shared = F.size(F.array_intersect("common_a", "common_b"))
    return both.filter(_enough(shared, F.col("size_a"), F.col("size_b"), percent)).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def _comparable_sets(documents: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Classes that may have a partner: size, common (shingles seen elsewhere) and first ones by order."""
    few = F.floor((100 - percent) * F.col("size") / 100)
    own = (_own_third(documents, words).groupBy("shingle")
           .agg(F.min("class").alias("class"), F.max("class").alias("last")).filter(F.col("class") == F.col("last"))
           .groupBy("class").agg(F.count("*").alias("own")))
    left = stored(classes.join(own, "class", "left").filter(F.coalesce("own", F.lit(0)) <= few)
                  .select("class", "size", "doc_id"), "comparable-classes")
    shingles = _chosen(documents, left, words)
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    sets = (shingles.join(spread, "shingle").groupBy("class").agg(
        F.collect_set(F.struct("n", "shingle")).alias("found")).join(left, "class"))
    places = (few + 1 - F.col("size") + F.size("found")).cast("int")
    orders = [lambda x: x, F.bitwise_not, F.xxhash64]

    def first(turn) -> Column:
        ranked = F.array_sort(F.transform("found", lambda x: F.struct(
            x["n"].alias("n"), turn(x["shingle"]).alias("turn"), x["shingle"].alias("shingle"))))
        return F.transform(F.slice(ranked, F.lit(1), places), lambda x: x["shingle"])

    return sets.filter(places > 0).select(
        "class", "size", F.transform("found", lambda x: x["shingle"]).alias("common"),
        *(first(turn).alias(f"first_{i}") for i, turn in enumerate(orders)))


def links(documents: DataFrame, classes: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links (src, dst) between classes that connect all classes which similar pairs connect."""
    sets = stored(_comparable_sets(documents, classes, words, percent), "comparable-sets")
    places = sets.select("class", "size", F.size("common").alias("common"), F.explode("first_0").alias("shingle"))
    alone = F.struct(((F.col("size") - F.col("common")) / F.col("size")).alias("own"), "class", "size", "common")
    hubs = places.groupBy("shingle").agg(F.min(alone).alias("hub"), F.count("*").alias("n")).filter(F.col("n") > 1)
    stars = (places.join(hubs, "shingle")
             .filter((F.col("class") != F.col("hub.class"))
                     & _enough(F.least("common", "hub.common"), F.col("size"), F.col("hub.size"), percent))
             .select(F.col("class").alias("a"), F.col("hub.class").alias("b")).distinct())
    near = stored(_verified(stars, sets, percent), "similar-to-hub")
    group = stored(connected_components(near, sets.select(F.col("class").alias("id"))), "similar-groups")

    # What is left: pairs across groups, for which both sizes and common shingles allow a link.
    placed = places.join(group.withColumnRenamed("id", "class"), "class")
    mixed = placed.groupBy("shingle").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.min("size").alias("least")).filter("lo != hi")
    open_ = placed.join(mixed.select("shingle", "least"), "shingle").filter(
        _enough(F.col("common"), F.col("size"), F.col("least"), percent)).drop("least")
    firsts = [f"first_{i}" for i in range(3)]
    wide = open_.join(sets.select("class", *firsts), "class")
    a, b = (wide.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("class", "size", "common", "label", *firsts)))
            for s in "ab")
    across = a.join(b, "shingle").filter(
        (F.col("class_a") < F.col("class_b")) & (F.col("label_a") != F.col("label_b"))
        & _enough(F.least("common_a", "common_b"), F.col("size_a"), F.col("size_b"), percent)
        & F.arrays_overlap("first_1_a", "first_1_b") & F.arrays_overlap("first_2_a", "first_2_b")
        # A pair meets at each common shingle and counts at one of them.
        & (F.array_min(F.array_intersect("first_0_a", "first_0_b")) == F.col("shingle")))
    more = _verified(across.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")), sets, percent)
    return near.unionByName(more)


def components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the
    smallest doc_id that links reach. Null texts and texts without words have
    no shingles and no links; rows that share an id are told apart by text.
    """
    documents = documents.select("doc_id", "text")
    found = stored(_classes(documents, words), "shingle-classes")
    classes = found.filter("size > 0").groupBy("class").agg(F.first("size").alias("size"), F.min("doc_id").alias("doc_id"))
    pairs = stored(links(documents, classes, words, percent), "similar-classes")
    label = connected_components(pairs).withColumnRenamed("id", "class")
    least = (classes.join(label, "class").groupBy("label").agg(F.min("doc_id").alias("component_id")))
    whole = classes.join(label.join(least, "label").select("class", "component_id"), "class", "left").select(
        "class", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.join(whole, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
