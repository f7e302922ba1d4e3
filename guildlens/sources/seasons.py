"""A new season of the curated server table, begun from fresh server profiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import is_written
from ..tables import SERVER_FULL_INFO

PROFILE = {"server_name": "name", "language": "preferred_locale", "created_at": "created_at",
           "vanity_url": "vanity_url_code", "owner_id": "owner_id"}
CURATED = ("faction", "clan_name")


def next_season(server_full_info: DataFrame) -> int:
    return (server_full_info.agg(F.max("season")).first()[0] or 0) + 1


def season_rollover(server_full_info: DataFrame, server_snapshots: DataFrame, season: int,
                    run_ts: _dt.datetime) -> DataFrame:
    """The rows of ``season``: profiles as last sampled, faction and clan as in the season before.

    Servers without a snapshot keep their last profile, and new servers stay
    unclassified. Where several rows qualify, each column takes its smallest
    value. Members and channels of the snapshots are not read.
    """
    sampled = (server_snapshots.groupBy("server_id", "captured_at")
               .agg(F.struct(*[F.min(old).alias(new) for new, old in PROFILE.items()]).alias("fresh"))
               .groupBy("server_id").agg(F.max_by("fresh", "captured_at").alias("fresh")))
    earlier = server_full_info.filter(F.col("season") < season)
    last = earlier.filter(F.col("season") == earlier.agg(F.max("season")).scalar())
    kept = last.groupBy("server_id").agg(F.struct(*[F.min(c).alias(c) for c in (*PROFILE, *CURATED)]).alias("kept"))
    profile = [F.when(F.col("fresh").isNotNull(), F.col(f"fresh.{c}")).otherwise(F.col(f"kept.{c}")).alias(c) for c in PROFILE]
    return sampled.join(kept, "server_id", "full").select(
        F.lit(run_ts).cast("timestamp").alias("datetime"), "server_id", *profile,
        F.lit(season).cast("int").alias("season"), *[F.col(f"kept.{c}").alias(c) for c in CURATED])


def read_seasons(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SERVER_FULL_INFO).parquet(path).select(SERVER_FULL_INFO.names)


def open_season(server_full_info: DataFrame, server_snapshots: DataFrame, path: str, season: int,
                run_ts: _dt.datetime) -> DataFrame:
    """Add the season to the standing table at ``path``, begun with the stored one; return its rows.

    The table is partitioned by season, and only the new one is written: a
    rerun replaces it, and earlier seasons keep their files.
    """
    spark = server_full_info.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    if not is_written(spark, path):
        server_full_info.write.mode("overwrite").partitionBy("season").parquet(path)
    rows = season_rollover(server_full_info, server_snapshots, season, run_ts)
    rows.write.mode("overwrite").partitionBy("season").parquet(path)
    return read_seasons(spark, path).filter(F.col("season") == season)


# The default season, and the time of the last snapshot as the run's.
SEASON_ROLLOVER_SQL = """
WITH l AS (FROM server_full_info WHERE season = (SELECT max(season) FROM server_full_info)),
k AS (SELECT server_id, min(server_name) AS server_name, min(language) AS language, min(created_at) AS created_at,
             min(vanity_url) AS vanity_url, min(owner_id) AS owner_id, min(faction) AS faction, min(clan_name) AS clan_name
      FROM l GROUP BY server_id),
n AS (FROM server_snapshots s WHERE captured_at = (SELECT max(captured_at) FROM server_snapshots o WHERE o.server_id = s.server_id)),
f AS (SELECT server_id, true AS seen, min(name) AS name, min(preferred_locale) AS locale, min(created_at) AS created,
             min(vanity_url_code) AS vanity, min(owner_id) AS owner FROM n GROUP BY server_id)
SELECT (SELECT max(captured_at) FROM server_snapshots) AS datetime, server_id,
       CASE WHEN seen THEN name ELSE server_name END AS server_name, CASE WHEN seen THEN locale ELSE language END AS language,
       CASE WHEN seen THEN created ELSE created_at END AS created_at, CASE WHEN seen THEN vanity ELSE vanity_url END AS vanity_url,
       CASE WHEN seen THEN owner ELSE owner_id END AS owner_id,
       (SELECT CAST(coalesce(max(season), 0) + 1 AS INTEGER) FROM server_full_info) AS season, faction, clan_name
FROM f FULL JOIN k USING (server_id)
"""
