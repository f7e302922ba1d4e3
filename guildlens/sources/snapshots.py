"""Landed snapshots and channel lists: flatten them into the fact tables.

Each half-hourly tick lands one nested row per (collector, visible server)
with its voice channels (occupant ids) and members (activities), plus one
channel-list API response per tracked server. Flattening is narrow work
(``explode`` and array functions inside each row); the only shuffle joins
occupants to the listed voice channels of the same server and minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Channel objects of a channel-list response; only these fields are used.
CHANNEL_LIST = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("name", T.StringType()),
]))

VOICE_CHANNEL_TYPE = 2
PLAYING = "playing"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def minute(c: Column | str) -> Column:
    """A run's stamp: the capture time truncated to the UTC minute."""
    return F.date_trunc("minute", c)


def tracked_servers(rows: DataFrame, guild_ids: str, col: str = "server_id") -> DataFrame:
    """Rows of the servers named in a comma-separated id list (spaces trimmed).

    An empty list selects nothing. The list is a configuration value, a
    handful of ids, so it becomes an ``isin`` literal filter that reaches
    the scan.
    """
    ids = [int(x.strip()) for x in guild_ids.split(",") if x.strip()]
    if not ids:
        return rows.limit(0)
    return rows.filter(F.col(col).isin(ids))


def union_collectors(first: DataFrame, second: DataFrame, grain: list[str] | None = None) -> DataFrame:
    """One tick's output of two collectors, matched by column name.

    A server both collectors see appears twice; pass ``grain`` (the table's
    key columns) to keep one row per key instead.
    """
    both = first.unionByName(second)
    return both.dropDuplicates(grain) if grain else both


def usable_lists(channel_responses: DataFrame) -> DataFrame:
    """Successful channel-list responses with their parsed ``channels``, of any type.

    Only status 200 bodies that parse as a JSON array count; an error
    object, a NULL or malformed body gives no list. JSON functions stop
    behind the first value, so the body is also parsed as the only element
    of an array and of an object: only a body without anything else is both.
    """
    is_array = (F.json_array_length("body").isNotNull()
                & (F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1)
                & (F.json_object_keys(F.concat(F.lit('{"a":'), "body", F.lit("}"))) == F.array(F.lit("a"))))
    ok = channel_responses.filter((F.col("status") == 200) & F.coalesce(is_array, F.lit(False)))
    return ok.select("captured_at", "guild_id", F.from_json("body", CHANNEL_LIST).alias("channels"))


def voice_channel_list(channel_responses: DataFrame) -> DataFrame:
    """Voice channels (type 2) listed by usable channel-list responses."""
    parsed = usable_lists(channel_responses).select("captured_at", "guild_id", F.explode("channels").alias("c"))
    return parsed.filter(F.col("c.type") == VOICE_CHANNEL_TYPE).select(
        "captured_at",
        F.col("guild_id").try_cast("bigint").alias("server_id"),
        F.col("c.id").try_cast("bigint").alias("voice_id"),
        F.col("c.name").alias("voice_name"),
    )


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def playing_names(activities: Column) -> Column:
    """Trimmed, non-blank names of 'playing' activities, in their order."""
    playing = F.filter(activities, lambda a: (a["type"] == PLAYING) & a["name"].isNotNull())
    names = F.transform(playing, lambda a: _trim(a["name"]))
    return F.filter(names, lambda n: n != "")


def _joined_or_null(names: Column) -> Column:
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def snapshot_members(server_snapshots: DataFrame) -> DataFrame:
    """One row per member of each snapshot, with its voice channel and games.

    Members and channel occupants are exploded apart and joined on snapshot
    and user, so memory does not grow with members times occupants.
    Snapshots that agree in the hashed columns have the same occupants, so
    they can share them. The smallest channel id wins.
    """
    rows = server_snapshots.withColumn(
        "snapshot", F.xxhash64("captured_at", "collector", "server_id", "voice_channels"))
    rooms = (rows.select("snapshot", F.explode("voice_channels").alias("vc"))
             .select("snapshot", F.col("vc.id").alias("voice_id"), F.explode("vc.member_ids").alias("user_id"))
             .groupBy("snapshot", "user_id").agg(F.min("voice_id").alias("voice_id")))
    members = rows.select(
        "captured_at", "collector", "server_id", "snapshot", F.explode("members").alias("m")
    ).select(
        "captured_at", "collector", "server_id", "snapshot", F.col("m.id").alias("user_id"),
        F.coalesce(F.size("m.activities"), F.lit(0)).cast("int").alias("activities"),
        _joined_or_null(playing_names(F.col("m.activities"))).alias("playing"),
    )
    return members.join(rooms, ["snapshot", "user_id"], "left").select(
        "captured_at", "collector", "server_id", "user_id", "voice_id", "activities", "playing")


def playing_games(server_snapshots: DataFrame, *carried: str) -> DataFrame:
    """``user_activity`` rows as the collector stores them, with the ``carried`` snapshot columns."""
    members = server_snapshots.select(minute("captured_at").alias("datetime"), *carried,
                                      F.explode("members").alias("m"))
    games = playing_names(F.col("m.activities"))
    return members.filter(F.size(games) > 0).select(
        "datetime", F.col("m.id").alias("user_id"),
        F.array_join(games, ", ").alias("user_activity_name"), *carried)


def server_sizes_from_snapshots(server_snapshots: DataFrame, *carried: str) -> DataFrame:
    """``server_info`` rows: one per snapshot row, tracked server or not."""
    return server_snapshots.select(minute("captured_at").alias("datetime"), "server_id", "member_count", *carried)


def server_profile_ingest(server_snapshots: DataFrame) -> DataFrame:
    """Server profiles per (minute, server); one collector's row supplies them."""
    prof = F.struct(
        F.col("name").alias("server_name"), F.col("preferred_locale").alias("language"),
        "created_at", F.col("vanity_url_code").alias("vanity_url"), "owner_id")
    return (
        server_snapshots.groupBy(minute("captured_at").alias("datetime"), "server_id")
        .agg(F.min_by(prof, "collector").alias("p"))
        .select("datetime", "server_id", "p.server_name", "p.language", "p.created_at",
                "p.vanity_url", "p.owner_id")
    )


def collector_overlap(server_snapshots: DataFrame) -> DataFrame:
    """Servers sampled by several collectors in one tick, and whether they agree.

    Member sets are compared as sorted distinct id arrays; equal min and max
    over the group means every row holds the same set.
    """
    ids = F.array_sort(F.array_distinct(F.transform("members", lambda m: m["id"])))
    return (
        server_snapshots.select(minute("captured_at").alias("datetime"), "server_id", "collector",
                                "member_count", ids.alias("ids"))
        .groupBy("datetime", "server_id").agg(
            F.countDistinct("collector").alias("collectors"),
            ((F.count("member_count") == F.count("*"))
             & (F.min("member_count") == F.max("member_count"))).alias("same_size"),
            (F.min("ids") == F.max("ids")).alias("same_members"),
        ).filter(F.col("collectors") > 1)
    )


def snapshot_ingest(server_snapshots: DataFrame, channel_responses: DataFrame, *carried: str) -> DataFrame:
    """``voice_users`` rows: occupants of listed voice channels per snapshot.

    A snapshot matches the channel lists of its server captured in the same
    UTC minute; unlisted, empty or absent channels give nothing, and
    repeated snapshot rows repeat their output.
    """
    listed = voice_channel_list(channel_responses).select(
        minute("captured_at").alias("datetime"), "server_id", "voice_id", "voice_name")
    return channel_occupants(server_snapshots, *carried).join(listed, ["datetime", "server_id", "voice_id"]).select(
        "datetime", "user_id", "server_id", "voice_name", "voice_id", *carried)


def channel_occupants(server_snapshots: DataFrame, *carried: str) -> DataFrame:
    """One row per user in each voice channel of each snapshot."""
    return server_snapshots.select(
        minute("captured_at").alias("datetime"), "server_id", *carried,
        F.explode("voice_channels").alias("vc"),
    ).select("datetime", "server_id", *carried, F.col("vc.id").alias("voice_id"),
             F.explode("vc.member_ids").alias("user_id"))


SERVER_SIZES_FROM_SNAPSHOTS_SQL = """
SELECT date_trunc('minute', captured_at) AS datetime, server_id, member_count FROM server_snapshots
"""

VOICE_CHANNEL_LIST_SQL = """
WITH ok AS (
    SELECT captured_at, guild_id, CAST(body AS JSON) AS j FROM channel_responses
    WHERE status = 200 AND regexp_matches(body, '^\\s*\\[') AND json_valid(body)
),
c AS (SELECT captured_at, guild_id, unnest(from_json(j, '[{"id":"VARCHAR","type":"INTEGER","name":"VARCHAR"}]')) AS c FROM ok)
SELECT captured_at, TRY_CAST(guild_id AS BIGINT) AS server_id, TRY_CAST(c.id AS BIGINT) AS voice_id,
       c.name AS voice_name
FROM c WHERE c.type = 2
"""

SNAPSHOT_INGEST_SQL = """
WITH ok AS (
    SELECT captured_at, guild_id, CAST(body AS JSON) AS j FROM channel_responses
    WHERE status = 200 AND regexp_matches(body, '^\\s*\\[') AND json_valid(body)
),
c AS (SELECT captured_at, guild_id, unnest(from_json(j, '[{"id":"VARCHAR","type":"INTEGER","name":"VARCHAR"}]')) AS c FROM ok),
l AS (
    SELECT date_trunc('minute', captured_at) AS datetime, TRY_CAST(guild_id AS BIGINT) AS server_id,
           TRY_CAST(c.id AS BIGINT) AS voice_id, c.name AS voice_name
    FROM c WHERE c.type = 2
),
v AS (SELECT date_trunc('minute', captured_at) AS datetime, server_id, unnest(voice_channels) AS vc FROM server_snapshots),
o AS (SELECT datetime, server_id, vc.id AS voice_id, unnest(vc.member_ids) AS user_id FROM v)
SELECT o.datetime, o.user_id, o.server_id, l.voice_name, o.voice_id
FROM o JOIN l USING (datetime, server_id, voice_id)
"""

PLAYING_GAMES_SQL = """
WITH m AS (SELECT date_trunc('minute', captured_at) AS datetime, unnest(members) AS m FROM server_snapshots),
g AS (
    SELECT datetime, m.id AS user_id,
           list_filter(list_transform(list_filter(m.activities, lambda a: a.type = 'playing' AND a.name IS NOT NULL),
                                      lambda a: regexp_replace(a.name, '^\\s+|\\s+$', '', 'g')),
                       lambda n: n <> '') AS games
    FROM m
)
SELECT datetime, user_id, array_to_string(games, ', ') AS user_activity_name FROM g WHERE len(games) > 0
"""
