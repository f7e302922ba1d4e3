"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int, each: bool = False,
                   max_bytes: int = 1 << 16) -> tuple[list[str], list]:
    """At most ``most`` labelled texts (with ``each``: for each value of ``label``), and their labels.

    ``labels`` has doc_id and ``label``. Documents are chosen by a hash of
    their id, so reruns choose the same ones. Rows without text, id or label
    and texts over ``max_bytes`` are not chosen, which bounds what reaches the
    driver.
    """
    ranked = (
        documents.filter(F.octet_length("text").between(1, max_bytes)).select("doc_id")
        .join(labels.select("doc_id", F.col(label).alias("label")), "doc_id")
        .filter(F.col("label").isNotNull())
    )
    turn = (F.xxhash64("doc_id"), F.col("doc_id"))
    if each:
        ranked = (ranked.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(*turn)))
                  .filter(F.col("n") <= most).drop("n"))
    else:
        ranked = ranked.orderBy(*turn).limit(most)
    found = (documents.select("doc_id", "text").filter(F.octet_length("text").between(1, max_bytes))
             .join(F.broadcast(ranked), "doc_id").select("doc_id", "text", "label").toPandas()
             .drop_duplicates("doc_id").sort_values("doc_id"))
    return found["text"].tolist(), found["label"].tolist()


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; 0 for a missing id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % F.lit(divisor), F.lit(0))
