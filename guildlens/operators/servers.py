"""Server-level dashboards: sizes, growth, coverage and collection health."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import on_dates, utc_date
from .members import roster_member_count
from .report import current_season

HALF_HOUR_S = 1800


def _date(v: _dt.date | str | Column) -> Column:
    return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))


def server_growth(server_info: DataFrame) -> DataFrame:
    """End-of-day member count per server and its change since the previous day.

    The day's size is the count at its greatest datetime (largest on ties),
    taken with a struct ``max`` that combines map-side; the previous-day
    difference is a window over the per-day rows, which are few per server.
    """
    daily = (
        server_info.filter(F.col("member_count").isNotNull())
        .groupBy("server_id", utc_date("datetime").alias("day"))
        .agg(F.max(F.struct("datetime", "member_count")).getField("member_count").alias("size"))
    )
    w = Window.partitionBy("server_id").orderBy("day")
    return daily.select("server_id", "day", "size",
                        (F.col("size") - F.lag("size").over(w)).alias("delta"))


SERVER_GROWTH_SQL = """
WITH d AS (
    SELECT server_id, CAST(datetime AS DATE) AS day,
           arg_max(member_count, (datetime, member_count)) AS size
    FROM server_info WHERE member_count IS NOT NULL GROUP BY 1, 2
)
SELECT server_id, day, size, size - lag(size) OVER (PARTITION BY server_id ORDER BY day) AS delta
FROM d
"""


def roster_vs_size_gap(user_guild: DataFrame, server_info: DataFrame) -> DataFrame:
    """Roster-derived member counts next to the sampled size on the same day."""
    members = roster_member_count(user_guild).select("server_id", "day", "members")
    sizes = server_growth(server_info).select("server_id", "day", "size")
    return members.join(sizes, ["server_id", "day"]).select(
        "server_id", "day", "members", "size",
        (F.col("size") - F.col("members")).alias("gap"),
        F.when(F.col("size") != 0, F.col("members").cast("double") / F.col("size")).alias("ratio"),
    )


ROSTER_VS_SIZE_GAP_SQL = """
WITH m AS (
    SELECT server_id, CAST(datetime AS DATE) AS day, count(DISTINCT user_id) AS members
    FROM user_guild GROUP BY 1, 2
),
s AS (
    SELECT server_id, CAST(datetime AS DATE) AS day,
           arg_max(member_count, (datetime, member_count)) AS size
    FROM server_info WHERE member_count IS NOT NULL GROUP BY 1, 2
)
SELECT server_id, day, members, size, size - members AS gap,
       CASE WHEN size <> 0 THEN CAST(members AS DOUBLE) / size END AS ratio
FROM m JOIN s USING (server_id, day)
"""


def coverage_summary(server_info: DataFrame, voice_users: DataFrame,
                     user_guild: DataFrame) -> DataFrame:
    """Headline totals in one row; each total is its own scalar subquery."""
    spark = server_info.sparkSession
    return spark.range(1).select(
        server_info.agg(F.countDistinct("server_id")).scalar().alias("servers"),
        voice_users.agg(F.countDistinct("voice_id")).scalar().alias("channels"),
        user_guild.agg(F.countDistinct("user_id")).scalar().alias("members"),
        voice_users.agg(F.countDistinct("user_id")).scalar().alias("voice_users"),
        server_info.agg(F.countDistinct("datetime")).scalar().alias("samples"),
        server_info.agg(F.min("datetime")).scalar().alias("first_sample"),
        server_info.agg(F.max("datetime")).scalar().alias("last_sample"),
    )


COVERAGE_SUMMARY_SQL = """
SELECT (SELECT count(DISTINCT server_id) FROM server_info) AS servers,
       (SELECT count(DISTINCT voice_id) FROM voice_users) AS channels,
       (SELECT count(DISTINCT user_id) FROM user_guild) AS members,
       (SELECT count(DISTINCT user_id) FROM voice_users) AS voice_users,
       (SELECT count(DISTINCT datetime) FROM server_info) AS samples,
       (SELECT min(datetime) FROM server_info) AS first_sample,
       (SELECT max(datetime) FROM server_info) AS last_sample
"""


def server_overview(server_info: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
                    as_of: _dt.date | str, days: int = 7) -> DataFrame:
    """One row per sampled server: latest size, name, faction and recent voice users."""
    sizes = server_info.groupBy("server_id").agg(
        F.max(F.when(F.col("member_count").isNotNull(),
                     F.struct("datetime", "member_count"))).alias("s")
    ).select("server_id", F.col("s.member_count").alias("latest_size"),
             F.col("s.datetime").alias("latest_size_at"))
    end = _date(as_of).cast("timestamp")
    start = F.date_sub(_date(as_of), days).cast("timestamp")
    recent = (
        on_dates(voice_users, F.date_sub(_date(as_of), days), _date(as_of))
        .filter((F.col("datetime") >= start) & (F.col("datetime") < end))
        .groupBy("server_id").agg(F.countDistinct("user_id").alias("voice_users"))
    )
    dim = current_season(server_full_info).groupBy("server_id").agg(
        F.min("server_name").alias("server_name"), F.min("faction").alias("faction"))
    return (
        sizes.join(recent, "server_id", "left").join(dim, "server_id", "left")
        .select("server_id", "server_name", "faction", "latest_size", "latest_size_at",
                F.coalesce("voice_users", F.lit(0)).cast("bigint").alias("voice_users"))
    )


def server_overview_sql(as_of: str, days: int = 7) -> str:
    return f"""
WITH s AS (
    SELECT server_id,
           arg_max(member_count, (datetime, member_count)) FILTER (WHERE member_count IS NOT NULL) AS latest_size,
           max(datetime) FILTER (WHERE member_count IS NOT NULL) AS latest_size_at
    FROM server_info GROUP BY 1
),
r AS (
    SELECT server_id, count(DISTINCT user_id) AS voice_users FROM voice_users
    WHERE datetime >= CAST({as_of} - INTERVAL {int(days)} DAY AS TIMESTAMPTZ)
      AND datetime < CAST({as_of} AS TIMESTAMPTZ)
    GROUP BY 1
),
d AS (
    SELECT server_id, min(server_name) AS server_name, min(faction) AS faction
    FROM server_full_info WHERE season = (SELECT max(season) FROM server_full_info) GROUP BY 1
)
SELECT s.server_id, d.server_name, d.faction, s.latest_size, s.latest_size_at,
       coalesce(r.voice_users, 0) AS voice_users
FROM s LEFT JOIN r USING (server_id) LEFT JOIN d USING (server_id)
"""


def _slot(ts: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
                                       / HALF_HOUR_S) * HALF_HOUR_S)


def missed_ticks(server_info: DataFrame) -> DataFrame:
    """Half-hour slots without any stored sample, grouped into outage runs.

    The slot list grows with the covered time span (48 per day), not with
    the data volume, so the gaps-and-islands window over it stays small.
    """
    present = server_info.select(_slot("datetime").alias("slot_start")).distinct()
    bounds = present.agg(F.min("slot_start").alias("lo"), F.max("slot_start").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 30 MINUTES"))).alias("slot_start"))
    missing = spine.join(present, "slot_start", "left_anti")
    idx = (F.unix_seconds("slot_start") / HALF_HOUR_S).cast("long")
    w = Window.orderBy("slot_start")
    runs = missing.select("slot_start", (idx - F.row_number().over(w)).alias("_run"))
    rw = Window.partitionBy("_run")
    return runs.select(
        "slot_start",
        F.min("slot_start").over(rw).alias("run_start"),
        F.count("*").over(rw).cast("int").alias("run_slots"),
    )


MISSED_TICKS_SQL = """
WITH p AS (SELECT DISTINCT to_timestamp(floor(epoch(datetime) / 1800) * 1800) AS slot FROM server_info),
s AS (
    SELECT generate_series AS slot
    FROM generate_series((SELECT min(slot) FROM p), (SELECT max(slot) FROM p), INTERVAL 30 MINUTE)
),
m AS (SELECT slot FROM s WHERE slot NOT IN (SELECT slot FROM p)),
r AS (
    SELECT slot, CAST(epoch(slot) / 1800 AS BIGINT) - row_number() OVER (ORDER BY slot) AS run FROM m
)
SELECT slot AS slot_start, min(slot) OVER (PARTITION BY run) AS run_start,
       CAST(count(*) OVER (PARTITION BY run) AS INTEGER) AS run_slots
FROM r
"""


def duplicate_sample_audit(voice_users: DataFrame, server_info: DataFrame,
                           user_activity: DataFrame) -> DataFrame:
    """Row, distinct-row and repeated-row counts per fact table and UTC day.

    Whole-row distinctness is a group-by on every column (NULL equals NULL),
    whose per-group counts are then summed per day.
    """
    def audit(df: DataFrame, name: str) -> DataFrame:
        groups = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        return groups.groupBy(utc_date("datetime").alias("day")).agg(
            F.sum("n").alias("rows"), F.count("*").alias("distinct_rows")
        ).select(F.lit(name).alias("table_name"), "day", "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"))

    return (audit(voice_users, "voice_users")
            .unionByName(audit(server_info, "server_info"))
            .unionByName(audit(user_activity, "user_activity")))


DUPLICATE_SAMPLE_AUDIT_SQL = """
WITH a AS (
    SELECT 'voice_users' AS table_name, CAST(datetime AS DATE) AS day, count(*) AS n
    FROM voice_users GROUP BY ALL
    UNION ALL
    SELECT 'voice_users', day, -count(*) FROM (SELECT DISTINCT *, CAST(datetime AS DATE) AS day FROM voice_users) GROUP BY ALL
    UNION ALL
    SELECT 'server_info', CAST(datetime AS DATE), count(*) FROM server_info GROUP BY ALL
    UNION ALL
    SELECT 'server_info', day, -count(*) FROM (SELECT DISTINCT *, CAST(datetime AS DATE) AS day FROM server_info) GROUP BY ALL
    UNION ALL
    SELECT 'user_activity', CAST(datetime AS DATE), count(*) FROM user_activity GROUP BY ALL
    UNION ALL
    SELECT 'user_activity', day, -count(*) FROM (SELECT DISTINCT *, CAST(datetime AS DATE) AS day FROM user_activity) GROUP BY ALL
)
SELECT table_name, day,
       CAST(sum(n) FILTER (WHERE n > 0) AS BIGINT) AS rows,
       CAST(-sum(n) FILTER (WHERE n < 0) AS BIGINT) AS distinct_rows,
       CAST(sum(n) AS BIGINT) AS extra_rows
FROM a GROUP BY 1, 2
"""
