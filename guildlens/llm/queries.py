"""The text operators applied to whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from . import (
    alignment, contamination, katz, language, lines, middle, mixing, neighbours, prefix_bpe, quality, similar, tokens,
    toxicity,
)
from .sampling import id_remainder, labelled_texts

TOXIC_FROM = 0.7
GOOD_FROM = 0.5


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a backoff model of six sevenths of them."""
    documents = _table(spark, base, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    model = katz.train(documents.filter(~held_out))
    return katz.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by inner product."""
    vectors = _table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, base: str, per_language: int = 1000) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, base, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    learned = documents.filter(~held_out & F.col("lang").isNotNull())
    model = language.train(*labelled_texts(learned, learned, "lang", per_language, each=True), *language.document_counts(learned))
    return language.identify(documents, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_model(documents: DataFrame, labels: DataFrame, most: int = 5000) -> toxicity.ToxicityModel:
    """Learn from labels of two thirds of the ids."""
    learned = labels.filter(id_remainder(F.col("doc_id"), 3) != 1)
    return toxicity.train(*labelled_texts(documents, learned, "toxic", most))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document."""
    documents = _table(spark, base, "documents")
    score = toxicity.score(documents, toxicity_model(documents, _table(spark, base, "labels")))
    return documents.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, base: str, most: int = 8000) -> DataFrame:
    """The quality of every document, learned from labels of two thirds of the ids."""
    documents = _table(spark, base, "documents")
    learned = _table(spark, base, "labels").filter(id_remainder(F.col("doc_id"), 3) != 1)
    texts, labels = labelled_texts(documents, learned, "quality", most)
    model = quality.train(quality.measures_of(texts), labels)
    return documents.select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), quality.score(documents, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often each document enters a mix whose sources weigh 1, 2, 3 in turn."""
    return mixing.mix(_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return lines.remove_repeated(_table(spark, base, "documents")).select("doc_id", "removed_lines", "text")


def token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    documents = _table(spark, base, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count(documents, path).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    documents = _table(spark, base, "documents")
    found = contamination.passages(documents, _table(spark, base, "benchmark"))
    return documents.select("doc_id", F.explode(found).alias("hit")).select("doc_id", "hit.*")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 over five-word shingles."""
    return similar.components(_table(spark, base, "documents"))


def tokenizer_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded bytes."""
    ranks = prefix_bpe.shared_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, base, "documents").select("doc_id", prefix_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(prefix_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and restored, as digests."""
    documents = _table(spark, base, "documents")
    moved = documents.select("doc_id", middle.rearrange(F.col("text"), middle.draws(F.col("doc_id"))).alias("m")).select("doc_id", "m.*")
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def tokenizer_alignment(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = _table(spark, base, "documents").select("doc_id", "text")
    aligned = alignment.align(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = stored(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "tokens.n_a", "tokens.n_b", "tokens.n_groups",
        F.size("tokens.links").cast("long").alias("n_links"),
        F.when(F.col("tokens.n_groups") == 0, "").otherwise(F.sha2("tokens.groups", 256)).alias("groups_sha256"),
        "tokens.links"), "token-links")
    return alignment.with_link_counts(rows).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
