"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildlens.llm import contamination, lines, mixing, similar, toxicity
from guildlens.llm.queries import TOXIC_FROM, toxicity_model
from guildlens.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.score(docs, model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those that hold nothing else go."""
    left = lines.remove_repeated(docs)
    blank = F.coalesce(F.length(F.btrim("text", F.lit(mixing.BLANKS))), F.lit(0)) == 0
    return left.filter((F.col("removed_lines") == 0) | ~blank).select(
        *(F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col(c)).alias(c)
          if c == "n_chars" else c for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; rows that share it all stay."""
    copies = similar.components(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination.passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.filter(F.size(found) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered by ``copy`` (which replaces a column of that name)."""
    copies = mixing.mix(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("n")).select(
        F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    return docs.drop("copy").select(F.struct("*").alias("doc")).join(
        copies, F.col("doc.doc_id").eqNullSafe(F.col("id"))).select("doc.*", "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
