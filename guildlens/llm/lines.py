"""Removal of passages that repeat across documents, by short runs of lines.

A line ends with a line feed or with a sentence, so that passages are found
inside paragraphs too. A run begins at every line and is as short as a repeat may
be: two lines or more with 40 bytes together, or one line of 50 words. Any
longer passage that repeats thus has a whole run in common with its first
occurrence, wherever it stands and whatever surrounds it.

Runs that occur more than once are compared line by line with their first
occurrence, together with the lines around them. Unbroken stretches of equal lines
that are long enough for a repeat are removed; equal lines that stand alone among
others are nobody's passage and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

MARK = "\x01"
REACH = 4
LEAST_BYTES = 40
LONG_LINE = 50
MOST_LINES = 2 * LEAST_BYTES  # fewer lines have as many bytes unless most are blank


def split_lines(text: Column) -> Column:
    """Lines with their ends, which joined give the text again."""
    marked = text
    for end in (". ", "! ", "? ", "\n"):
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    plain = F.split(marked, MARK)
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, r"(?<=[.!?] |\n)")).otherwise(plain)


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n"))


def _bare_lines() -> Column:
    """The lines of ``text`` without outer blanks, to be split once however often they are used."""
    return F.explode(F.array(F.transform(split_lines(F.col("text")), _bare))).alias("bare")


def _with_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, key, bare, hashes): lines without outer blanks, and their hashes."""
    return (documents.filter("text is not null")
            .select("doc_id", F.xxhash64("doc_id", "text").alias("key"), _bare_lines())
            .select("doc_id", "key", "bare", F.explode(F.array(F.transform("bare", lambda line: F.xxhash64(line)))).alias("hashes")))


def _is_long(line: Column) -> Column:
    """Whether a line is a passage by itself."""
    own = F.octet_length(line)
    return (own >= 2 * LONG_LINE - 1) & (own - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) >= LONG_LINE - 1)


def equal_stretches(lines: Column, old: Column) -> Column:
    """Positions of lines in unbroken stretches equal to ``old`` that count as passages.

    Both hold a run with equal hashes, so if all lines are equal, they are one passage.
    """
    unequal = F.zip_with(lines, old, lambda x, y: ~F.coalesce(x == y, F.lit(False)))
    places = F.filter(F.transform(unequal, lambda x, i: F.when(x, i)), F.isnotnull)

    def counts(r: Column) -> Column:
        n = r["hi"] - r["lo"] + 1
        own = F.slice(lines, r["lo"] + 1, n)
        return F.when(n == 1, _is_long(F.get(own, F.lit(0)))).when(n > 1, F.octet_length(F.array_join(own, "")) >= LEAST_BYTES).otherwise(False)

    def between(at: Column) -> Column:
        stretches = F.zip_with(F.concat(F.array(F.lit(-1)), at), F.concat(at, F.array(F.size(lines))),
                               lambda x, y: F.struct((x + 1).alias("lo"), (y - 1).alias("hi")))
        return F.flatten(F.transform(F.filter(stretches, counts), lambda r: F.sequence(r["lo"], r["hi"])))

    some = F.flatten(F.transform(F.array(places), between))  # as a lambda's argument, the places are found once
    return F.when(lines == old, F.sequence(F.lit(0), F.size(lines) - 1)).otherwise(some)


def runs(documents: DataFrame) -> DataFrame:
    """(doc_id, key, start, size, run) for the shortest run of lines from each line on that counts as a passage."""
    def counted(i: Column) -> Column:
        """How many lines from i on have the least bytes together; null when the text ends before."""
        return F.aggregate(
            F.slice("bare", i + 1, F.lit(MOST_LINES)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("bytes")),
            lambda s, x: F.when(s["bytes"] >= LEAST_BYTES, s).otherwise(
                F.struct((s["n"] + 1).alias("n"), (s["bytes"] + F.octet_length(x)).alias("bytes"))),
            lambda s: F.when(s["bytes"] >= LEAST_BYTES, s["n"]))

    def size(line: Column, i: Column) -> Column:
        return F.when(_is_long(line), 1).when(F.octet_length(line) + F.octet_length(F.get("bare", i + 1)) >= LEAST_BYTES, 2).otherwise(counted(i))

    def run(n: Column, i: Column) -> Column:
        return F.when(n == 2, F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1))).otherwise(
            F.xxhash64(F.slice("hashes", i + 1, n)))

    sized = _with_lines(documents).select("doc_id", "key", "hashes", F.explode(F.array(F.transform("bare", size))).alias("sizes"))
    return (sized.select("doc_id", "key", "hashes", F.posexplode("sizes").alias("start", "size")).filter("size IS NOT NULL")
            .select("doc_id", "key", "start", "size", run(F.col("size"), F.col("start")).alias("run")))


def repeated(documents: DataFrame) -> DataFrame:
    """(key, lines): places of lines that repeat those of an earlier place, checked byte by byte.

    Repeated runs that lie alike in two documents form one span. A span
    and the lines around it are compared with the first document line by line.
    """
    place = F.struct("doc_id", "key", "start")
    every = stored(runs(documents), "line-runs")
    first = every.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    shift = F.col("start") - F.col("first.start")
    spans = (every.join(first, "run").filter(place != F.col("first"))
             .groupBy("key", F.col("first.key").alias("from_key"), shift.alias("shift"))
             .agg(F.min("start").alias("lo"), F.max(F.col("start") + F.col("size")).alias("hi"))
             .select("key", "from_key", F.greatest(F.col("lo") - REACH, F.lit(0), "shift").alias("lo"),
                     (F.col("hi") + REACH).alias("hi"), "shift"))
    spans = stored(spans.select("key", "lo", "hi", "from_key", (F.col("lo") - F.col("shift")).alias("from_lo")), "line-spans")
    asked = spans.unionByName(spans.select(
        F.col("from_key").alias("key"), F.col("from_lo").alias("lo"), (F.col("hi") - F.col("lo") + F.col("from_lo")).alias("hi")
    ).distinct(), allowMissingColumns=True)
    # Only documents with spans are split again.
    text = (documents.filter("text is not null").select(F.xxhash64("doc_id", "text").alias("key"), "text")
            .join(asked.groupBy("key").agg(F.collect_set(F.struct("lo", "hi", "from_key", "from_lo")).alias("spans")), "key")
            .select("key", "spans", _bare_lines())
            .select("key", "bare", F.explode("spans").alias("s"))
            .select("key", "s.*", F.slice("bare", F.col("s.lo") + 1, F.col("s.hi") - F.col("s.lo")).alias("lines"),
                    (F.col("s.hi") - F.col("s.lo")).alias("size")))
    source = text.filter("from_key IS NULL").select(
        F.col("key").alias("from_key"), F.col("lo").alias("from_lo"), "size", F.col("lines").alias("old"))
    return text.filter("from_key IS NOT NULL").join(source.distinct(), ["from_key", "from_lo", "size"]).select(
        "key", F.transform(equal_stretches(F.col("lines"), F.col("old")), lambda i: i + F.col("lo")).alias("lines"))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of ``text``, and ``removed_lines``.

    The first occurrence by doc_id stays, so no line vanishes from the corpus.
    Rows equal in id and text count as one document. Null texts stay null; a
    text that only repeats others becomes empty. All other columns are kept.
    """
    old = stored(repeated(documents), "repeated-lines").groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("old"))
    keyed = documents.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    # As a lambda's argument, the lines are split once, not for each line kept.
    kept = F.transform(F.array(split_lines(F.col("doc.text"))), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "old"), lambda i: F.get(lines, i)), ""))
    repeats = F.col("old").isNotNull()
    text = F.when(repeats, F.get(kept, F.lit(0))).otherwise(F.col("doc.text")).alias("text")
    return keyed.join(old, "key", "left").select(
        *(text if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns if c != "removed_lines"),
        F.when(repeats, F.size("old")).otherwise(0).alias("removed_lines"))
