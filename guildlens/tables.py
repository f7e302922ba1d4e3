"""Table names, schemas and loading.

Stored tables (appended by earlier runs):
  voice_users       tick x user seen in a voice channel
  user_activity     tick x member playing a game (repeated per shared server)
  server_info       tick x visible server with its member count
  user_guild        roster load x server x member
  server_full_info  curated server dimension, one row per server x season

Landed raw inputs (before ingest):
  roster_lines      lines of landed tab-separated roster files
  channel_responses channel-list API responses per tracked server and tick
  server_snapshots  nested per-tick server snapshots from each collector
  late_voice_samples voice samples that arrived hours or days after their tick
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .session import use_utc

STORED = ("voice_users", "user_activity", "server_info", "user_guild", "server_full_info")
LANDED = ("roster_lines", "channel_responses", "server_snapshots", "late_voice_samples")

VOICE_USERS = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("voice_name", T.StringType()),
    T.StructField("voice_id", T.LongType()),
])

USER_ACTIVITY = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_activity_name", T.StringType()),
])

SERVER_INFO = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("member_count", T.LongType()),
])

USER_GUILD = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_display_name", T.StringType()),
    T.StructField("avatar", T.StringType()),
    T.StructField("user_role_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("flags", T.StringType()),
    T.StructField("boosting_since", T.TimestampType()),
])

SERVER_FULL_INFO = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("vanity_url", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("faction", T.StringType()),
    T.StructField("clan_name", T.StringType()),
])

ROSTER_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CHANNEL_RESPONSES = T.StructType([
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("guild_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SERVER_SNAPSHOTS = T.StructType([
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("collector", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("member_count", T.LongType()),
    T.StructField("preferred_locale", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("vanity_url_code", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("voice_channels", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("member_ids", T.ArrayType(T.LongType())),
    ]))),
    T.StructField("members", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("activities", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("name", T.StringType()),
        ]))),
    ]))),
])

LATE_VOICE_SAMPLES = T.StructType([T.StructField("received_at", T.TimestampType()), *VOICE_USERS.fields])

SCHEMAS = {
    "late_voice_samples": LATE_VOICE_SAMPLES,
    "voice_users": VOICE_USERS,
    "user_activity": USER_ACTIVITY,
    "server_info": SERVER_INFO,
    "user_guild": USER_GUILD,
    "server_full_info": SERVER_FULL_INFO,
    "roster_lines": ROSTER_LINES,
    "channel_responses": CHANNEL_RESPONSES,
    "server_snapshots": SERVER_SNAPSHOTS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``<base>/<name>.parquet`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables kept under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
