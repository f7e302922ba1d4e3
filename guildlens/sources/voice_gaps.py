"""Recovery of voice presence that was lost with a server's channel list.

The collectors store who is in a voice channel only if the server's channel
list of that minute names the channel. A failed or incomplete list loses these
rows, but the snapshots still hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from . import sinks, snapshots

PRESENCE = ("datetime", "user_id", "server_id", "voice_id")


def _nearest_names(wanted: DataFrame, names: DataFrame) -> DataFrame:
    """For each wanted (voice_id, datetime) the channel's name nearest in time, the earlier one on a tie.

    Wanted and named minutes of one channel meet in one window, a list that
    grows with the covered time and not with the channel's users.
    """
    named = names.join(wanted.select("voice_id").distinct(), "voice_id", "left_semi").groupBy("voice_id", "datetime").agg(
        F.min("voice_name").alias("name"), F.lit(False).alias("asked"))
    asked = wanted.select("voice_id", "datetime", F.lit(None).cast("string").alias("name"), F.lit(True).alias("asked"))
    times = asked.unionByName(named).groupBy("voice_id", "datetime").agg(F.min("name").alias("name"), F.max("asked").alias("asked"))
    in_order = Window.partitionBy("voice_id").orderBy("datetime")
    known = F.when(F.col("name").isNotNull(), F.struct("datetime", "name"))
    before = F.last(known, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    now = F.unix_micros("datetime")
    sooner = F.col("b").isNotNull() & (F.col("a").isNull() | (now - F.unix_micros("b.datetime") <= F.unix_micros("a.datetime") - now))
    return times.select("*", before.alias("b"), after.alias("a")).filter("asked").select(
        "voice_id", "datetime", F.when(sooner, F.col("b.name")).otherwise(F.col("a.name")).alias("voice_name"))


def lost_presence(server_snapshots: DataFrame, channel_responses: DataFrame, voice_users: DataFrame) -> DataFrame:
    """Presence on tracked servers that is neither stored nor listed, with its cause and the channel's likely name.

    ``cause`` is ``no_list`` if the server has no usable channel list in that
    minute, else ``not_listed``. Channels that some list shows as another kind
    than voice are left out.
    """
    lists = snapshots.usable_lists(channel_responses).select(
        snapshots.minute("captured_at").alias("datetime"), F.col("guild_id").try_cast("bigint").alias("server_id"), "channels")
    channels = lists.select("datetime", "server_id", F.explode("channels").alias("c")).select(
        "datetime", "server_id", F.col("c.id").try_cast("bigint").alias("voice_id"), F.col("c.name").alias("voice_name"),
        F.coalesce(F.col("c.type") == snapshots.VOICE_CHANNEL_TYPE, F.lit(False)).alias("voice"))
    listed, other = channels.filter("voice"), channels.filter(~F.col("voice")).select("voice_id").distinct()

    tracked = channel_responses.select(F.col("guild_id").try_cast("bigint").alias("server_id")).distinct()
    seen = (snapshots.channel_occupants(server_snapshots.join(tracked, "server_id", "left_semi"))
            .filter(F.col("user_id").isNotNull() & F.col("voice_id").isNotNull()).select(*PRESENCE).distinct())
    # Only stored rows from the time of the snapshots can match.
    first, last = (server_snapshots.agg(f(snapshots.minute("captured_at"))).scalar() for f in (F.min, F.max))
    known = voice_users.filter((F.col("datetime") >= first) & (F.col("datetime") < last + F.expr("INTERVAL 1 MINUTE"))).select(
        snapshots.minute("datetime").alias("datetime"), "user_id", "server_id", "voice_id")
    lost = (seen.join(listed, ["datetime", "server_id", "voice_id"], "left_anti")
            .join(other, "voice_id", "left_anti").join(known, list(PRESENCE), "left_anti"))

    names = listed.select("voice_id", "datetime", "voice_name").unionByName(
        voice_users.select("voice_id", snapshots.minute("datetime").alias("datetime"), "voice_name")).filter("voice_name IS NOT NULL")
    with_list = lists.select("datetime", "server_id", F.lit("not_listed").alias("_cause")).distinct()
    return (lost.join(_nearest_names(lost.select("voice_id", "datetime").distinct(), names), ["voice_id", "datetime"], "left")
            .join(with_list, ["datetime", "server_id"], "left")
            .select("datetime", "user_id", "server_id", "voice_name", "voice_id",
                    F.coalesce("_cause", F.lit("no_list")).alias("cause")))


def recover(server_snapshots: DataFrame, channel_responses: DataFrame, voice_users: DataFrame, path: str) -> DataFrame:
    """Add lost presence to the standing voice table at ``path``, begun with the stored one; return what was added."""
    spark = voice_users.sparkSession
    sinks.start_table(voice_users, path)
    standing = sinks.read_batches(spark, path, voice_users.schema).select(voice_users.columns)
    lost = stored(lost_presence(server_snapshots, channel_responses, standing), "lost-presence")
    if not lost.isEmpty():
        sinks.merge_into_date_partitions(spark, path, lost.drop("cause"))
    return lost


VOICE_GAP_RECOVERY_SQL = """
WITH ok AS (
    SELECT date_trunc('minute', captured_at) AS datetime, TRY_CAST(guild_id AS BIGINT) AS server_id, CAST(body AS JSON) AS j
    FROM channel_responses WHERE status = 200 AND regexp_matches(body, '^\\s*\\[') AND json_valid(body)
),
c AS (SELECT datetime, server_id, unnest(from_json(j, '[{"id":"VARCHAR","type":"INTEGER","name":"VARCHAR"}]')) AS c FROM ok),
l AS (SELECT datetime, server_id, TRY_CAST(c.id AS BIGINT) AS voice_id, c.type AS type, c.name AS name FROM c),
v AS (SELECT date_trunc('minute', captured_at) AS datetime, server_id, unnest(voice_channels) AS vc FROM server_snapshots
      WHERE server_id IN (SELECT TRY_CAST(guild_id AS BIGINT) FROM channel_responses)),
o AS (SELECT DISTINCT datetime, unnest(vc.member_ids) AS user_id, server_id, vc.id AS voice_id FROM v),
lost AS (
    FROM o WHERE user_id IS NOT NULL AND voice_id IS NOT NULL
      AND NOT EXISTS (FROM l WHERE l.voice_id = o.voice_id AND l.type IS DISTINCT FROM 2)
      AND NOT EXISTS (FROM l WHERE l.voice_id = o.voice_id AND l.server_id = o.server_id AND l.datetime = o.datetime)
      AND NOT EXISTS (FROM voice_users s WHERE s.voice_id = o.voice_id AND s.server_id = o.server_id
                      AND s.user_id = o.user_id AND date_trunc('minute', s.datetime) = o.datetime)
),
n AS (SELECT voice_id, datetime, name FROM l WHERE type = 2 AND name IS NOT NULL
      UNION SELECT voice_id, date_trunc('minute', datetime), voice_name FROM voice_users),
w AS (SELECT t.voice_id, t.datetime, arg_min(n.name, (abs(epoch_us(n.datetime) - epoch_us(t.datetime)), epoch_us(n.datetime), n.name)) AS name
      FROM (SELECT DISTINCT voice_id, datetime FROM lost) t JOIN n USING (voice_id) GROUP BY ALL)
SELECT lost.datetime, user_id, lost.server_id, w.name AS voice_name, lost.voice_id,
       CASE WHEN EXISTS (FROM ok WHERE ok.server_id = lost.server_id AND ok.datetime = lost.datetime)
            THEN 'not_listed' ELSE 'no_list' END AS cause
FROM lost LEFT JOIN w ON w.voice_id = lost.voice_id AND w.datetime = lost.datetime
"""
