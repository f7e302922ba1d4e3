"""Runs of several collectors, appended to the stored fact tables and logged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from . import snapshots

RUN = ("datetime", "collector")


def of_tracked_servers(server_snapshots: DataFrame, tracked: dict[str, str]) -> DataFrame:
    """Snapshots of servers that their collector tracks.

    ``tracked`` gives a comma-separated list of server ids for each collector;
    an empty list tracks nothing, a collector without an entry tracks all.
    """
    for collector, text in tracked.items():
        ids = [int(x) for x in text.split(",") if x.strip()]
        mine = F.col("collector").eqNullSafe(F.lit(collector))
        server_snapshots = server_snapshots.filter(~mine | (F.col("server_id").isin(ids) if ids else F.lit(False)))
    return server_snapshots


def _append(rows: DataFrame, path: str) -> DataFrame:
    """Write each run as a partition of its own, replacing an earlier try; count the stored rows by run."""
    spark = rows.sparkSession
    out = rows.withColumns({"snapshot_date": utc_date("datetime"), "run": F.col("datetime")})
    parts = ["snapshot_date", "run", "collector"]
    spread = [c for c in rows.columns if c not in RUN]
    (out.repartitionByRange(*parts, *spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))
    return spark.read.schema(out.schema).parquet(path).groupBy(F.col("run").alias("datetime"), "collector").count()


def collector_runs(server_snapshots: DataFrame, channel_responses: DataFrame, stored: dict[str, DataFrame],
                   root: str, tracked: dict[str, str] | None = None) -> DataFrame:
    """Append all landed runs below ``root`` and return a log with one row for each.

    A run is one minute of one collector. Voice rows come from the servers it
    tracks, sizes and games from all it sees; what two collectors see is stored
    twice. ``stored`` holds the rows of voice_users, server_info and
    user_activity from before. The totals add those to the rows of this and all
    earlier runs, those of earlier landings included. They need the runs in one
    task: a few numbers for each half hour.
    """
    seen = server_snapshots.select(snapshots.minute("captured_at").alias("datetime"), "collector").distinct()
    rows = {
        "voice_users": snapshots.snapshot_ingest(
            of_tracked_servers(server_snapshots, tracked or {}), channel_responses, "collector"),
        "server_info": snapshots.server_sizes_from_snapshots(server_snapshots, "collector"),
        "user_activity": snapshots.playing_games(server_snapshots, "collector"),
    }
    names = {"voice_users": "voice", "server_info": "size", "user_activity": "activity"}
    run = [F.col(c) for c in RUN]
    parts = [seen.select(*run, F.lit(None).cast("string").alias("name"), F.lit(0).cast("bigint").alias("n"))]
    for table, name in names.items():
        parts.append(_append(rows[table], f"{root}/{table}").select(*run, F.lit(name).alias("name"), F.col("count").alias("n")))
    log = reduce(DataFrame.unionByName, parts).groupBy(*RUN).agg(
        F.bool_or(F.col("name").isNull()).alias("landed"),
        *(F.coalesce(F.sum(F.when(F.col("name") == n, F.col("n"))), F.lit(0)).alias(f"{n}_rows") for n in names.values()))
    so_far = Window.orderBy(*RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return log.select("landed", *RUN, *(f"{n}_rows" for n in names.values()), *(
        (F.sum(f"{n}_rows").over(so_far) + F.lit(stored[t].count())).alias(f"{n}_total") for t, n in names.items())).filter(
            "landed").drop("landed")
