"""Mixing sources to target shares of words by entropy balancing.

Each source gets a target number of words. Among all ways to weigh documents
that meet the targets, entropy balancing takes the one closest to the corpus as
it is: every word counts at the rate exp(dual), with one dual variable for each
target. Newton steps solve for the duals. They need the documents' sizes only as
sums over each constraint, so the documents are summed up once.

Rates become whole copies: all documents of a source get the rate's whole part,
and a repeatable choice of documents, whose words fill up the rest, one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.indexing import dense_index
from ..session import stored

BLANKS = " \t\n\x0b\f\r"
NEWTON_STEPS = 60
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(
        F.size(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of all words by weight.

    Weights repeat over the sources by code point, null last. A target stops at
    ``most`` times its source's size, and the others share the excess by
    weight until none is above.
    """
    place = dense_index(sources.filter("source is not null"), "source", "place")
    last = place.count()
    cycle = F.array(*map(F.lit, weights))
    weighed = stored(sources.join(place, "source", "left").withColumn(
        "weight", F.get(cycle, F.coalesce("place", F.lit(last)) % len(weights)).cast("double")), "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    limit, level, before = F.col("source_size") * F.lit(float(most)), 0.0, None
    while level != before:
        full = limit < F.col("weight") * F.lit(level)
        row = weighed.agg(F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        before, level = level, (total - (row["full"] or 0)) / row["free"] if row["free"] else level
    return weighed.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def balance(sources: DataFrame) -> DataFrame:
    """Add ``rate``, exp of the dual that makes source_size * rate meet ``target``."""
    share = F.col("target") / F.col("source_size")
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda x, _: x - 1 + share * F.exp(-x))
    return sources.withColumn("rate", F.when(F.col("source_size") > 0, F.exp(dual)).otherwise(0.0))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each document.

    Documents without words get no copies. The choice of documents for one
    more copy depends on a hash of their ids, so reruns agree; rows that share
    an id are chosen together or by turns.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).alias("turn")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rated = stored(balance(targets(sources, weights, float(most))).withColumn(
        "whole", F.least(F.floor(F.col("rate") + 1e-9), F.lit(most))).withColumn(
        "more", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))), "source-rates")

    # Fill up ``more`` words in the order of ``turn``: whole buckets first, then the documents of one bucket.
    bucket = F.floor(F.col("turn") / F.lit((1 << 40) // BUCKETS))
    filled = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sized.filter("size > 0").groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
           .withColumn("before", F.coalesce(F.sum("words").over(filled), F.lit(0)))
           .join(rated.select(F.col("source").alias("s"), "more"), F.col("source").eqNullSafe(F.col("s")))
           .filter((F.col("before") < F.col("more")) & (F.col("before") + F.col("words") >= F.col("more")))
           .select(F.col("source").alias("s"), "bucket", (F.col("more") - F.col("before")).alias("room")))
    each = Window.partitionBy("source").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sized.filter("size > 0").withColumn("b", bucket)
            .join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("b") == F.col("bucket")))
            .withColumn("before", F.coalesce(F.sum("size").over(each), F.lit(0)))
            .filter(F.col("before") + F.col("size") / 2 <= F.col("room"))
            .groupBy("source").agg(F.max("turn").alias("last")))
    ends = (cut.join(edge, F.col("s").eqNullSafe(F.col("source")), "left")
            .select("s", F.coalesce("last", F.col("bucket") * F.lit((1 << 40) // BUCKETS) - 1).alias("last")))
    rated = rated.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last"))
    return sized.join(rated, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") == 0, 0).otherwise(F.least(
            F.col("whole") + (F.col("turn") <= F.col("last")).cast("long"), F.lit(most))).alias("copies"))
