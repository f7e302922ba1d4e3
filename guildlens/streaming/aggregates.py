"""Streaming dashboards: hourly online users, channel occupancy, game
players, collector health and the latest server size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import games_of, utc_date
from .common import incremental_job, run_available, table_stream


def _hour(c: str = "datetime"):
    return F.date_trunc("hour", c)


def _slot(c: str = "datetime"):
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(c)) / 1800) * 1800)


def hourly_online(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Distinct voice users per UTC hour and server, kept current."""
    def partial(b: DataFrame) -> DataFrame:
        return b.select(_hour().alias("hour_start"), "server_id", "user_id").distinct() \
            .withColumn("day", utc_date("hour_start"))

    def combine(p: DataFrame) -> DataFrame:
        return p.groupBy("day", "hour_start", "server_id").agg(
            F.countDistinct("user_id").alias("users"))

    return incremental_job(spark, stream, root, partial, combine).select(
        "hour_start", "server_id", "users")


def channel_occupancy(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Distinct users per (tick, voice channel), kept current.

    Samples hardly repeat, so repeats are left to the count, which brings the
    samples of a tick and channel together once.
    """
    def partial(b: DataFrame) -> DataFrame:
        return b.select("datetime", "voice_id", "server_id", "user_id").withColumn("day", utc_date("datetime"))

    def combine(p: DataFrame) -> DataFrame:
        return p.repartition("datetime", "voice_id").groupBy("day", "datetime", "voice_id").agg(
            F.min("server_id").alias("server_id"), F.countDistinct("user_id").alias("users"))

    return incremental_job(spark, stream, root, partial, combine).select(
        "datetime", "voice_id", "server_id", "users")


def game_players_hourly(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Distinct players per UTC hour and game, kept current."""
    def partial(b: DataFrame) -> DataFrame:
        return (b.select(_hour().alias("hour_start"), "user_id",
                         F.explode(games_of("user_activity_name")).alias("game"))
                .distinct().withColumn("day", utc_date("hour_start")))

    def combine(p: DataFrame) -> DataFrame:
        return p.groupBy("day", "hour_start", "game").agg(F.countDistinct("user_id").alias("players"))

    return incremental_job(spark, stream, root, partial, combine).select(
        "hour_start", "game", "players")


def tick_health(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Per half-hour slot: servers sampled, rows and NULL sizes, kept current."""
    def partial(b: DataFrame) -> DataFrame:
        return (b.groupBy(_slot().alias("slot_start"), "server_id").agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("member_count").isNull()).alias("null_sizes"))
            .withColumn("day", utc_date("slot_start")))

    def combine(p: DataFrame) -> DataFrame:
        return p.groupBy("day", "slot_start").agg(
            F.countDistinct("server_id").alias("servers"),
            F.sum("null_sizes").cast("bigint").alias("null_sizes"),
            F.sum("rows").cast("bigint").alias("rows"))

    return incremental_job(spark, stream, root, partial, combine).select(
        "slot_start", "servers", "null_sizes", "rows")


def server_size_latest(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Each server's latest non-NULL size, as a stateful streaming aggregate.

    The state is one struct per server (its newest datetime and the largest
    count there), restored from the checkpoint on restart. Each batch emits
    the servers it updated; they are stored per batch and the newest value
    per server is read back, so an older late row can never replace a newer
    one and a replayed batch only rewrites itself.
    """
    latest = (stream.filter(F.col("member_count").isNotNull())
              .groupBy("server_id")
              .agg(F.max(F.struct("datetime", "member_count")).alias("s")))
    updates = f"{root}/updates"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        (batch.withColumn("batch", F.lit(int(batch_id)))
         .write.mode("overwrite").partitionBy("batch").parquet(updates))

    run_available(latest, process, f"{root}/checkpoint", output_mode="update")
    return (spark.read.parquet(updates).groupBy("server_id").agg(F.max("s").alias("s"))
            .select("server_id", F.col("s.member_count").alias("latest_size"),
                    F.col("s.datetime").alias("latest_at")))


def stream_of(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, base, name, max_files)
