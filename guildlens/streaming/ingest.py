"""Streaming ingest of landed rosters and presence snapshots.

Both writers are replay-safe: every micro-batch writes into its own
``batch`` partition with dynamic partition overwrite, so a batch replayed
after a restart replaces its own rows instead of adding them again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import utc_date
from ..sources import roster_files, snapshots
from ..sources.sinks import VOICE_KEY
from ..tables import USER_GUILD, VOICE_USERS
from .common import is_dir, refresh_days, run_available, write_partials

BATCH_RUN = StructType([StructField("run_ts", StringType())])


def _write_batch(df: DataFrame, path: str, batch_id: int, day_col: str = "datetime") -> None:
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (df.withColumn("snapshot_date", utc_date(day_col)).withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").partitionBy("snapshot_date", "batch").parquet(path))


def _stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a stream's table; none while no batch has written to it."""
    if not is_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def current_minute() -> str:
    """The UTC minute of now."""
    return _dt.datetime.now(_dt.timezone.utc).replace(second=0, microsecond=0).isoformat()


def _first_run(spark: SparkSession, root: str, batch_id: int) -> str:
    """The minute at which a batch first ran.

    It is stored before the batch is loaded. A replay, even on a later day,
    thus writes to the same date partition and replaces its own rows.
    """
    path = f"{root}/batch_runs/batch={int(batch_id)}"
    known = _stored_rows(spark, path, BATCH_RUN).first()
    if known:
        return known["run_ts"]
    now = current_minute()
    spark.createDataFrame([(now,)], BATCH_RUN).coalesce(1).write.mode("overwrite").parquet(path)
    return now


def roster_stream_ingest(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load each landed roster file once, stamped with its batch's run minute.

    Rejected files of each batch are written next to the table with their
    reason. Returns the loaded ``user_guild`` rows.
    """
    table, rejects = f"{root}/user_guild", f"{root}/rejected_files"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = roster_files.roster_ingest(batch, _first_run(spark, root, batch_id))
        _write_batch(rows, table, batch_id)
        bad = roster_files.rejected_files(batch).withColumn("batch", F.lit(int(batch_id)))
        bad.write.mode("overwrite").partitionBy("batch").parquet(rejects)

    run_available(lines, process, f"{root}/checkpoint")
    return _stored_rows(spark, table, USER_GUILD)


def presence_stream_ingest(spark: SparkSession, snapshot_stream: DataFrame,
                           response_stream: DataFrame, root: str) -> DataFrame:
    """Voice presence from snapshots and channel lists, in whatever order they land.

    Each batch stores its occupants and listed channels, then joins those of
    the days it touches anew. A snapshot or a channel list that lands hours
    late thus still finds its counterpart, and repeated samples appear once.
    Server sizes and game activity are appended from the snapshot stream alone.
    """
    partials, voice_path = f"{root}/presence_partials", f"{root}/voice_users"
    channel = ["day", "datetime", "server_id", "voice_id"]
    listed = snapshots.voice_channel_list(response_stream).select(
        snapshots.minute("captured_at").alias("datetime"), "server_id", "voice_id",
        F.lit(None).cast("bigint").alias("user_id"), "voice_name", F.lit(True).alias("listed"))
    occupants = snapshots.channel_occupants(snapshot_stream).withColumns(
        {"voice_name": F.lit(None).cast("string"), "listed": F.lit(False)})

    def joined(rows: DataFrame) -> DataFrame:
        names = rows.filter("listed").select(*channel, "voice_name")
        return (rows.filter("NOT listed").select(*channel, "user_id").join(names, channel)
                .groupBy("day", *VOICE_KEY).agg(F.min("voice_name").alias("voice_name")))

    def process_voice(batch: DataFrame, batch_id: int) -> None:
        days = write_partials(batch.distinct().withColumn("day", utc_date("datetime")), partials, batch_id)
        refresh_days(spark, partials, voice_path, days, joined)

    def process_facts(batch: DataFrame, batch_id: int) -> None:
        _write_batch(snapshots.server_sizes_from_snapshots(batch), f"{root}/server_info", batch_id)
        _write_batch(snapshots.playing_games(batch), f"{root}/user_activity", batch_id)

    run_available(occupants.unionByName(listed), process_voice, f"{root}/checkpoint_voice")
    run_available(snapshot_stream, process_facts, f"{root}/checkpoint_facts")
    return _stored_rows(spark, voice_path, VOICE_USERS)
