"""Voice-presence dashboards over ``voice_users``.

Distinct counts are written with ``countDistinct``; Spark rewrites them into
a first aggregation on (group keys, value) that combines map-side, so a hot
server (the home server alone holds about a tenth of all samples) is spread
over many tasks by the user id before its per-group totals are summed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import on_dates, utc_date, week_start
from .report import current_season


def _ts(v: _dt.datetime | str | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("timestamp")


def _date(v: _dt.date | str | Column) -> Column:
    return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))


def daily_voice_users(voice_users: DataFrame) -> DataFrame:
    """Distinct users and ticks per (server, day), plus an all-servers row per day."""
    rolled = (
        voice_users.select("server_id", utc_date("datetime").alias("day"), "user_id", "datetime")
        .rollup("day", "server_id")
        .agg(F.countDistinct("user_id").alias("users"),
             F.countDistinct("datetime").alias("ticks"),
             F.grouping_id().alias("_g"))
    )
    return rolled.filter(F.col("_g") < 3).select("server_id", "day", "users", "ticks")


DAILY_VOICE_USERS_SQL = """
SELECT server_id, CAST(datetime AS DATE) AS day,
       count(DISTINCT user_id) AS users, count(DISTINCT datetime) AS ticks
FROM voice_users GROUP BY server_id, CAST(datetime AS DATE)
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(datetime AS DATE),
       count(DISTINCT user_id), count(DISTINCT datetime)
FROM voice_users GROUP BY CAST(datetime AS DATE)
"""


def weekly_voice(voice_users: DataFrame) -> DataFrame:
    """Distinct users, active days and samples per server and Monday-based week."""
    return (
        voice_users.groupBy("server_id", week_start("datetime").alias("week_start"))
        .agg(F.countDistinct("user_id").alias("users"),
             F.countDistinct(utc_date("datetime")).alias("active_days"),
             F.countDistinct("datetime", "user_id").alias("samples"))
    )


WEEKLY_VOICE_SQL = """
SELECT server_id, CAST(date_trunc('week', datetime) AS DATE) AS week_start,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CAST(datetime AS DATE)) AS active_days,
       count(DISTINCT (datetime, user_id)) AS samples
FROM voice_users GROUP BY 1, 2
"""


def activity_heatmap(voice_users: DataFrame, server_id: int | None = None) -> DataFrame:
    """Distinct users, samples and days by ISO weekday (1 = Monday) and UTC hour.

    Samples hardly repeat, so they are brought together by user before any are
    counted: a first count over each input split would only hold the whole
    split in memory. Each user then gives one row per weekday and hour.
    """
    rows = voice_users
    if server_id is not None:
        rows = rows.filter(F.col("server_id") == F.lit(server_id))
    slot = [(F.weekday("datetime") + 1).cast("int").alias("weekday"), F.hour("datetime").cast("int").alias("hour")]
    users = (rows.select("datetime", "user_id", "server_id").repartition("user_id").distinct()
             .groupBy(*slot, "user_id").agg(F.count("*").alias("n"))
             .groupBy("weekday", "hour").agg(F.count("*").alias("users"), F.sum("n").alias("samples")))
    days = rows.groupBy(*slot).agg(F.countDistinct(utc_date("datetime")).alias("days"))
    return users.join(days, ["weekday", "hour"]).select("weekday", "hour", "users", "samples", "days")


ACTIVITY_HEATMAP_SQL = """
SELECT CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(DISTINCT user_id) AS users,
       count(DISTINCT (datetime, user_id, server_id)) AS samples,
       count(DISTINCT CAST(datetime AS DATE)) AS days
FROM voice_users GROUP BY 1, 2
"""


def _per_tick(voice_users: DataFrame, key: str) -> DataFrame:
    """Distinct users per (key, tick): the concurrency seen at each sample."""
    return voice_users.groupBy(key, "datetime").agg(
        F.countDistinct("user_id").alias("tick_users"),
        F.min("server_id").alias("tick_server"),
        F.min("voice_name").alias("tick_name"),
    )


def channel_load(voice_users: DataFrame) -> DataFrame:
    """Occupied ticks, peak and mean concurrent users per voice channel.

    Two aggregations: users per (channel, tick), then per channel. The name
    is the one at the channel's latest tick (the smallest there).
    """
    ticks = _per_tick(voice_users, "voice_id")
    return ticks.groupBy("voice_id").agg(
        F.min("tick_server").alias("server_id"),
        F.max_by("tick_name", "datetime").alias("voice_name"),
        F.count("*").alias("occupied_ticks"),
        F.max("tick_users").alias("peak_users"),
        F.avg("tick_users").alias("mean_users"),
    )


CHANNEL_LOAD_SQL = """
WITH t AS (
    SELECT voice_id, datetime, count(DISTINCT user_id) AS n,
           min(server_id) AS s, min(voice_name) AS name
    FROM voice_users GROUP BY voice_id, datetime
)
SELECT voice_id, min(s) AS server_id, arg_max(name, datetime) AS voice_name,
       count(*) AS occupied_ticks, max(n) AS peak_users, avg(n) AS mean_users
FROM t GROUP BY voice_id
"""


def server_detail(voice_users: DataFrame, server_id: int) -> DataFrame:
    """Per-day users, channels, ticks and peak concurrency of one server."""
    rows = voice_users.filter(F.col("server_id") == F.lit(server_id))
    daily = rows.groupBy(utc_date("datetime").alias("day")).agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("voice_id").alias("channels"),
        F.countDistinct("datetime").alias("ticks"),
    )
    peak = (
        rows.groupBy("datetime").agg(F.countDistinct("user_id").alias("n"))
        .groupBy(utc_date("datetime").alias("day")).agg(F.max("n").alias("peak_concurrent"))
    )
    return daily.join(peak, "day").select("day", "users", "channels", "ticks", "peak_concurrent")


def server_detail_sql(server_id: str) -> str:
    return f"""
WITH r AS (SELECT * FROM voice_users WHERE server_id = {server_id}),
t AS (SELECT datetime, count(DISTINCT user_id) AS n FROM r GROUP BY datetime)
SELECT d.day, d.users, d.channels, d.ticks, p.peak_concurrent FROM
  (SELECT CAST(datetime AS DATE) AS day, count(DISTINCT user_id) AS users,
          count(DISTINCT voice_id) AS channels, count(DISTINCT datetime) AS ticks
   FROM r GROUP BY 1) d
JOIN (SELECT CAST(datetime AS DATE) AS day, max(n) AS peak_concurrent FROM t GROUP BY 1) p
USING (day)
"""


def compare_servers_hourly(voice_users: DataFrame, server_a: int, server_b: int,
                           start: _dt.datetime | str, end: _dt.datetime | str) -> DataFrame:
    """Two servers' hourly distinct voice users side by side; empty hours are 0.

    The hour spine is generated (one row per hour in [start, end)), and the
    counts come from one conditional aggregation over the filtered scan.
    """
    start_c, end_c = _ts(start), _ts(end)
    spark = voice_users.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(start_c, F.greatest(start_c, end_c - F.expr("INTERVAL 1 HOUR")),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    ).filter(F.col("hour_start") < end_c)
    rows = on_dates(voice_users, F.to_date(start_c), F.to_date(end_c)).filter(
        F.col("server_id").isin(server_a, server_b)
        & (F.col("datetime") >= start_c) & (F.col("datetime") < end_c)
    )
    counts = rows.groupBy(F.date_trunc("hour", "datetime").alias("hour_start")).agg(
        F.countDistinct(F.when(F.col("server_id") == F.lit(server_a), F.col("user_id"))).alias("users_a"),
        F.countDistinct(F.when(F.col("server_id") == F.lit(server_b), F.col("user_id"))).alias("users_b"),
    )
    return spine.join(counts, "hour_start", "left").select(
        "hour_start",
        F.coalesce("users_a", F.lit(0)).cast("bigint").alias("users_a"),
        F.coalesce("users_b", F.lit(0)).cast("bigint").alias("users_b"),
    )


def compare_servers_hourly_sql(server_a: str, server_b: str, start: str, end: str) -> str:
    return f"""
WITH spine AS (
    SELECT generate_series AS hour_start
    FROM generate_series({start}, {end} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)
),
r AS (
    SELECT date_trunc('hour', datetime) AS h, server_id, user_id FROM voice_users
    WHERE datetime >= {start} AND datetime < {end}
)
SELECT s.hour_start,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.h = s.hour_start AND server_id = {server_a}) AS users_a,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.h = s.hour_start AND server_id = {server_b}) AS users_b
FROM spine s
"""


def category_active_users(voice_users: DataFrame, server_full_info: DataFrame,
                          end: _dt.datetime | str) -> DataFrame:
    """Distinct voice users per UTC hour and faction over the 24 hours before end.

    A server's factions are its distinct non-NULL factions in the current
    season; a server with none (or not curated) counts under NULL, and one
    with several counts under each.
    """
    end_c = _ts(end)
    factions = (
        current_season(server_full_info).filter(F.col("faction").isNotNull())
        .select("server_id", "faction").distinct()
    )
    start_c = end_c - F.expr("INTERVAL 24 HOURS")
    rows = on_dates(voice_users, F.to_date(start_c), F.to_date(end_c)).filter(
        (F.col("datetime") >= start_c) & (F.col("datetime") < end_c)
    )
    return (
        rows.join(factions, "server_id", "left")
        .groupBy("faction", F.date_trunc("hour", "datetime").alias("hour_start"))
        .agg(F.countDistinct("user_id").alias("users"))
    )


def category_active_users_sql(end: str) -> str:
    return f"""
WITH f AS (
    SELECT DISTINCT server_id, faction FROM server_full_info
    WHERE season = (SELECT max(season) FROM server_full_info) AND faction IS NOT NULL
)
SELECT f.faction, date_trunc('hour', v.datetime) AS hour_start, count(DISTINCT v.user_id) AS users
FROM voice_users v LEFT JOIN f USING (server_id)
WHERE v.datetime >= {end} - INTERVAL 24 HOUR AND v.datetime < {end}
GROUP BY 1, 2
"""


def channel_name_history(voice_users: DataFrame) -> DataFrame:
    """Every (channel, name) seen, with its first and last sample.

    names_for_channel counts the channel's distinct non-NULL names; it is a
    window over the already aggregated (channel, name) rows, which are few
    per channel.
    """
    names = voice_users.groupBy("voice_id", "voice_name").agg(
        F.min("server_id").alias("server_id"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )
    return names.withColumn(
        "names_for_channel", F.count("voice_name").over(Window.partitionBy("voice_id"))
    ).select("voice_id", "voice_name", "server_id", "first_seen", "last_seen", "names_for_channel")


CHANNEL_NAME_HISTORY_SQL = """
SELECT voice_id, voice_name, min(server_id) AS server_id, min(datetime) AS first_seen,
       max(datetime) AS last_seen,
       (SELECT count(DISTINCT voice_name) FROM voice_users w WHERE w.voice_id = v.voice_id) AS names_for_channel
FROM voice_users v GROUP BY voice_id, voice_name
"""


def cross_server_voice_users(voice_users: DataFrame, from_date: _dt.date | str,
                             to_date: _dt.date | str) -> DataFrame:
    """Users in voice on at least two servers between two UTC dates (inclusive)."""
    rows = on_dates(voice_users, _date(from_date), _date(to_date))
    return (
        rows.groupBy("user_id").agg(
            F.countDistinct("server_id").alias("servers"),
            F.countDistinct("datetime", "server_id").alias("samples"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        ).filter(F.col("servers") >= 2)
    )


def cross_server_voice_users_sql(from_date: str, to_date: str) -> str:
    return f"""
SELECT user_id, count(DISTINCT server_id) AS servers,
       count(DISTINCT (datetime, server_id)) AS samples,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM voice_users
WHERE CAST(datetime AS DATE) BETWEEN {from_date} AND {to_date}
GROUP BY user_id HAVING count(DISTINCT server_id) >= 2
"""


def retention_cohorts(voice_users: DataFrame) -> DataFrame:
    """Weekly retention per server by the week of each user's first sample there.

    Every offset from 0 up to the server's last sampled week appears, with
    zeros, so the cohort curves have no holes.
    """
    active = voice_users.select(
        "server_id", "user_id", week_start("datetime").alias("week")
    ).distinct()
    first = active.groupBy("server_id", "user_id").agg(F.min("week").alias("cohort_week"))
    offsets = (
        active.join(first, ["server_id", "user_id"])
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("server_id", "cohort_week", "week_offset").agg(F.count("*").alias("retained"))
    )
    sizes = first.groupBy("server_id", "cohort_week").agg(F.count("*").alias("cohort_size"))
    last_week = active.groupBy("server_id").agg(F.max("week").alias("last_week"))
    spine = sizes.join(last_week, "server_id").select(
        "server_id", "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int")))
        .alias("week_offset"),
    )
    return spine.join(offsets, ["server_id", "cohort_week", "week_offset"], "left").select(
        "server_id", "cohort_week", "week_offset", "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
    )


RETENTION_COHORTS_SQL = """
WITH a AS (
    SELECT DISTINCT server_id, user_id, CAST(date_trunc('week', datetime) AS DATE) AS week
    FROM voice_users
),
f AS (SELECT server_id, user_id, min(week) AS cohort_week FROM a GROUP BY 1, 2),
sizes AS (SELECT server_id, cohort_week, count(*) AS cohort_size FROM f GROUP BY 1, 2),
lw AS (SELECT server_id, max(week) AS last_week FROM a GROUP BY 1),
spine AS (
    SELECT s.server_id, s.cohort_week, s.cohort_size,
           CAST(unnest(range(0, CAST((lw.last_week - s.cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset
    FROM sizes s JOIN lw USING (server_id)
),
ret AS (
    SELECT f.server_id, f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset,
           count(*) AS retained
    FROM a JOIN f USING (server_id, user_id) GROUP BY 1, 2, 3
)
SELECT sp.server_id, sp.cohort_week, sp.week_offset, sp.cohort_size,
       coalesce(r.retained, 0) AS retained
FROM spine sp LEFT JOIN ret r USING (server_id, cohort_week, week_offset)
"""


FIRST_VOICE_DATE_SQL = """
SELECT server_id, min(CAST(datetime AS DATE)) AS first_voice_date FROM voice_users GROUP BY 1
"""


def server_peak_hours(voice_users: DataFrame, top: int = 3) -> DataFrame:
    """Each server's busiest clock hours (UTC), by mean concurrent voice users.

    Concurrency is the distinct users at a tick; a clock hour's mean runs
    over the ticks sampled in that hour of the day on any date. The top
    hours per server are ranked by that mean (ties to the earlier hour);
    the ranking window runs over at most 24 rows per server.
    """
    ticks = voice_users.groupBy("server_id", "datetime").agg(F.countDistinct("user_id").alias("n"))
    hours = ticks.groupBy("server_id", F.hour("datetime").cast("int").alias("hour")).agg(
        F.avg("n").alias("mean_users"), F.max("n").alias("peak_users"), F.count("*").alias("ticks"))
    rank = F.row_number().over(Window.partitionBy("server_id").orderBy(F.desc("mean_users"), F.asc("hour")))
    return (hours.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("server_id", "rank", "hour", "mean_users", "peak_users", "ticks"))


def server_peak_hours_sql(top: int = 3) -> str:
    return f"""
WITH t AS (SELECT server_id, datetime, count(DISTINCT user_id) AS n FROM voice_users GROUP BY 1, 2),
h AS (
    SELECT server_id, CAST(hour(datetime) AS INTEGER) AS hour, avg(n) AS mean_users,
           max(n) AS peak_users, count(*) AS ticks
    FROM t GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY server_id ORDER BY mean_users DESC, hour) AS INTEGER) AS rank
    FROM h
)
SELECT server_id, rank, hour, mean_users, peak_users, ticks FROM r WHERE rank <= {int(top)}
"""


def voice_user_migration(voice_users: DataFrame) -> DataFrame:
    """Users whose main voice server changes from one week to the next.

    A user's main server in a Monday-based (UTC) week is the one where they
    were seen at the most distinct ticks, ties to the lower server id. One
    row is returned per user and week whose main server differs from the one
    of the week just before (the user was in voice in both weeks), with the
    ticks of both servers in both weeks, so a move can be told apart from a
    user who only split time. Rows with no user, server or time are ignored.

    Voice is reduced to ticks per (user, server, week) once, combining
    map-side. Each of those rows is also counted as the "previous week" of
    the week after, so one row per (user, week, server) carries both weeks'
    ticks; a single aggregate per (user, week) then picks both main servers.
    Both steps run in one shuffle on (user, week), whose groups hold one row
    per server the user used in two weeks, however many samples they have.
    """
    per = (voice_users
           .filter(F.col("user_id").isNotNull() & F.col("server_id").isNotNull()
                   & F.col("datetime").isNotNull())
           .groupBy("user_id", "server_id", week_start("datetime").alias("week"))
           .agg(F.countDistinct("datetime").alias("ticks")))
    both = (per.select("user_id", "server_id", F.explode(F.array(
                F.struct(F.col("week"), F.col("ticks").alias("now"), F.lit(0).cast("long").alias("prev")),
                F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("now"),
                         F.col("ticks").alias("prev")))).alias("w"))
            .select("user_id", "server_id", "w.*")
            .repartition("user_id", "week")
            .groupBy("user_id", "week", "server_id")
            .agg(F.sum("now").alias("now"), F.sum("prev").alias("prev")))
    neg = -F.col("server_id")
    picked = both.groupBy("user_id", "week").agg(
        F.max(F.struct(F.col("now"), neg.alias("neg_id"), F.col("prev"))).alias("to"),
        F.max(F.struct(F.col("prev"), neg.alias("neg_id"), F.col("now"))).alias("fr"))
    return (picked.filter((F.col("to.now") > 0) & (F.col("fr.prev") > 0)
                          & (F.col("to.neg_id") != F.col("fr.neg_id")))
            .select("user_id", "week",
                    (-F.col("fr.neg_id")).alias("from_server_id"), (-F.col("to.neg_id")).alias("to_server_id"),
                    F.col("fr.prev").alias("from_ticks_before"), F.col("fr.now").alias("from_ticks_after"),
                    F.col("to.prev").alias("to_ticks_before"), F.col("to.now").alias("to_ticks_after")))


VOICE_USER_MIGRATION_SQL = """
WITH per AS (
    SELECT user_id, CAST(date_trunc('week', datetime) AS DATE) AS week, server_id,
           count(DISTINCT datetime) AS ticks
    FROM voice_users
    WHERE user_id IS NOT NULL AND server_id IS NOT NULL AND datetime IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, week ORDER BY ticks DESC, server_id) AS rn FROM per
),
main AS (SELECT user_id, week, server_id, ticks FROM ranked WHERE rn = 1)
SELECT c.user_id, c.week, p.server_id AS from_server_id, c.server_id AS to_server_id,
       p.ticks AS from_ticks_before, coalesce(fa.ticks, 0) AS from_ticks_after,
       coalesce(tb.ticks, 0) AS to_ticks_before, c.ticks AS to_ticks_after
FROM main c
JOIN main p ON p.user_id = c.user_id AND p.week + 7 = c.week AND p.server_id <> c.server_id
LEFT JOIN per fa ON fa.user_id = c.user_id AND fa.week = c.week AND fa.server_id = p.server_id
LEFT JOIN per tb ON tb.user_id = c.user_id AND tb.week + 7 = c.week AND tb.server_id = c.server_id
"""
