"""Roster analyses over ``user_guild`` (and, where needed, ``voice_users``).

"Latest row" choices are written as ``min_by``/``max_by`` over an ordering
struct: hash aggregates that combine map-side, instead of windows that would
put a whole large server into one task. Per-server "latest date" lookups
aggregate to one row per server and are joined back (a small side that
adaptive execution broadcasts when its measured size allows).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import on_dates, utc_date


def _date(v: _dt.date | str | Column) -> Column:
    return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))


def _has_roles(c: str = "user_role_name") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def roster_member_count(user_guild: DataFrame) -> DataFrame:
    """Members, role holders and loads per server and UTC day."""
    return user_guild.groupBy("server_id", utc_date("datetime").alias("day")).agg(
        F.countDistinct("user_id").alias("members"),
        F.countDistinct(F.when(_has_roles(), F.col("user_id"))).alias("with_roles"),
        F.countDistinct("datetime").alias("loads"),
    )


ROSTER_MEMBER_COUNT_SQL = """
SELECT server_id, CAST(datetime AS DATE) AS day, count(DISTINCT user_id) AS members,
       count(DISTINCT CASE WHEN user_role_name IS NOT NULL AND user_role_name <> '' THEN user_id END) AS with_roles,
       count(DISTINCT datetime) AS loads
FROM user_guild GROUP BY 1, 2
"""


def latest_roster_rows(user_guild: DataFrame) -> DataFrame:
    """Each server's rows at its own latest UTC roster date, with ``day``."""
    dated = user_guild.withColumn("day", utc_date("datetime"))
    latest = dated.groupBy("server_id").agg(F.max("day").alias("day"))
    return dated.join(latest, ["server_id", "day"], "left_semi")


def booster_summary(user_guild: DataFrame) -> DataFrame:
    """Members, boosters and the earliest boost at each server's latest date."""
    return latest_roster_rows(user_guild).groupBy("server_id", "day").agg(
        F.countDistinct("user_id").alias("members"),
        F.countDistinct(F.when(F.col("boosting_since").isNotNull(), F.col("user_id"))).alias("boosters"),
        F.min("boosting_since").alias("earliest_boost"),
    )


BOOSTER_SUMMARY_SQL = """
WITH d AS (SELECT *, CAST(datetime AS DATE) AS day FROM user_guild),
l AS (SELECT server_id, max(day) AS day FROM d GROUP BY 1)
SELECT server_id, day, count(DISTINCT user_id) AS members,
       count(DISTINCT CASE WHEN boosting_since IS NOT NULL THEN user_id END) AS boosters,
       min(boosting_since) AS earliest_boost
FROM d JOIN l USING (server_id, day) GROUP BY 1, 2
"""


def new_account_joins(user_guild: DataFrame, days: int = 7) -> DataFrame:
    """Memberships whose account was created less than ``days`` before joining."""
    latest = user_guild.groupBy("server_id", "user_id").agg(
        F.max(F.struct("datetime", "joined_at", "created_at")).alias("r")
    ).select("server_id", "user_id", "r.created_at", "r.joined_at")
    diff = F.unix_micros("joined_at") - F.unix_micros("created_at")
    day_us = 86_400_000_000
    return latest.filter(
        F.col("created_at").isNotNull() & F.col("joined_at").isNotNull()
        & (diff >= 0) & (diff < F.lit(days * day_us))
    ).select("server_id", "user_id", "created_at", "joined_at",
             F.floor(diff / F.lit(day_us)).cast("int").alias("age_days"))


def new_account_joins_sql(days: int = 7) -> str:
    return f"""
WITH r AS (
    SELECT server_id, user_id,
           arg_max_null(created_at, (datetime, coalesce(joined_at, TIMESTAMPTZ '0001-01-01'),
                                     coalesce(created_at, TIMESTAMPTZ '0001-01-01'))) AS created_at,
           arg_max_null(joined_at, (datetime, coalesce(joined_at, TIMESTAMPTZ '0001-01-01'),
                                    coalesce(created_at, TIMESTAMPTZ '0001-01-01'))) AS joined_at
    FROM user_guild GROUP BY 1, 2
)
SELECT server_id, user_id, created_at, joined_at,
       CAST(floor((epoch_us(joined_at) - epoch_us(created_at)) / 86400000000) AS INTEGER) AS age_days
FROM r
WHERE created_at IS NOT NULL AND joined_at IS NOT NULL
  AND epoch_us(joined_at) - epoch_us(created_at) >= 0
  AND epoch_us(joined_at) - epoch_us(created_at) < {int(days)} * 86400000000
"""


def member_churn(user_guild: DataFrame) -> DataFrame:
    """Members joined and left per server between consecutive roster dates.

    The roster dates per server are few, so the previous/next date is a
    window over that small table; membership comparisons are anti-joins on
    (server, user, date), never a per-server collection of members.
    """
    m = user_guild.select("server_id", utc_date("datetime").alias("day"), "user_id").distinct()
    w = Window.partitionBy("server_id").orderBy("day")
    days = m.select("server_id", "day").distinct().select(
        "server_id", "day",
        F.lag("day").over(w).alias("prev_day"),
        F.lead("day").over(w).alias("next_day"),
    )
    md = m.join(days, ["server_id", "day"])
    other = m.select("server_id", F.col("day").alias("d2"), "user_id")
    joined = (
        md.filter(F.col("prev_day").isNotNull())
        .join(other, (md.server_id == other.server_id) & (md.user_id == other.user_id)
              & (md.prev_day == other.d2), "left_anti")
        .groupBy("server_id", "day").agg(F.count("*").alias("joined"))
    )
    left = (
        md.filter(F.col("next_day").isNotNull())
        .join(other, (md.server_id == other.server_id) & (md.user_id == other.user_id)
              & (md.next_day == other.d2), "left_anti")
        .groupBy("server_id", F.col("next_day").alias("day")).agg(F.count("*").alias("left_count"))
    )
    members = m.groupBy("server_id", "day").agg(F.count("*").alias("members"))
    return (
        days.filter(F.col("prev_day").isNotNull())
        .join(members, ["server_id", "day"])
        .join(joined, ["server_id", "day"], "left")
        .join(left, ["server_id", "day"], "left")
        .select("server_id", "day", "prev_day", "members",
                F.coalesce("joined", F.lit(0)).cast("bigint").alias("joined"),
                F.coalesce("left_count", F.lit(0)).cast("bigint").alias("left_count"))
    )


MEMBER_CHURN_SQL = """
WITH m AS (SELECT DISTINCT server_id, CAST(datetime AS DATE) AS day, user_id FROM user_guild),
d AS (
    SELECT server_id, day, lag(day) OVER (PARTITION BY server_id ORDER BY day) AS prev_day
    FROM (SELECT DISTINCT server_id, day FROM m)
)
SELECT d.server_id, d.day, d.prev_day,
       (SELECT count(*) FROM m WHERE m.server_id = d.server_id AND m.day = d.day) AS members,
       (SELECT count(*) FROM m WHERE m.server_id = d.server_id AND m.day = d.day
          AND m.user_id NOT IN (SELECT user_id FROM m p WHERE p.server_id = d.server_id AND p.day = d.prev_day)) AS joined,
       (SELECT count(*) FROM m WHERE m.server_id = d.server_id AND m.day = d.prev_day
          AND m.user_id NOT IN (SELECT user_id FROM m p WHERE p.server_id = d.server_id AND p.day = d.day)) AS left_count
FROM d WHERE d.prev_day IS NOT NULL
"""


def role_changes(user_guild: DataFrame) -> DataFrame:
    """Consecutive role changes per membership, NULL counting as a value."""
    loads = user_guild.select("user_id", "server_id", "datetime", "user_role_name").distinct()
    w = Window.partitionBy("user_id", "server_id").orderBy(
        F.col("datetime"), F.col("user_role_name").asc_nulls_first())
    return (
        loads.select("user_id", "server_id", F.col("datetime").alias("changed_at"),
                     F.lag("user_role_name").over(w).alias("old_roles"),
                     F.col("user_role_name").alias("new_roles"),
                     F.row_number().over(w).alias("_n"))
        .filter((F.col("_n") > 1) & ~F.col("old_roles").eqNullSafe(F.col("new_roles")))
        .drop("_n")
    )


ROLE_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT user_id, server_id, datetime, user_role_name FROM user_guild),
o AS (
    SELECT user_id, server_id, datetime AS changed_at,
           lag(user_role_name) OVER w AS old_roles, user_role_name AS new_roles,
           row_number() OVER w AS n
    FROM l
    WINDOW w AS (PARTITION BY user_id, server_id ORDER BY datetime, user_role_name NULLS FIRST)
)
SELECT user_id, server_id, changed_at, old_roles, new_roles FROM o
WHERE n > 1 AND old_roles IS DISTINCT FROM new_roles
"""


def member_search(user_guild: DataFrame, servers: list[int] | None = None,
                  from_date: _dt.date | str | None = None, to_date: _dt.date | str | None = None,
                  q: str | None = None) -> DataFrame:
    """Roster members matching optional server, date-range and name filters."""
    rows = user_guild
    if servers is not None:
        rows = rows.filter(F.col("server_id").isin(list(servers)))
    rows = on_dates(rows, None if from_date is None else _date(from_date),
                    None if to_date is None else _date(to_date))
    if q is not None:
        needle = F.lower(F.lit(q))
        rows = rows.filter(
            F.coalesce(F.lower("user_name").contains(needle), F.lit(False))
            | F.coalesce(F.lower("user_display_name").contains(needle), F.lit(False))
        )
    order = F.struct((-F.unix_micros("datetime")).alias("newest"),
                     F.col("user_name").isNull(), F.col("user_name"))
    picked = F.min_by(F.struct("user_name", "user_display_name", "datetime"), order)
    return rows.groupBy("user_id", "server_id").agg(picked.alias("r")).select(
        "user_id", "server_id", "r.user_name", "r.user_display_name",
        F.col("r.datetime").alias("last_seen"),
    )


def member_search_sql(from_date: str, to_date: str, q: str) -> str:
    return f"""
WITH r AS (
    SELECT * FROM user_guild
    WHERE CAST(datetime AS DATE) BETWEEN {from_date} AND {to_date}
      AND (coalesce(contains(lower(user_name), lower({q})), false)
           OR coalesce(contains(lower(user_display_name), lower({q})), false))
)
SELECT DISTINCT ON (user_id, server_id) user_id, server_id, user_name, user_display_name,
       datetime AS last_seen
FROM r ORDER BY user_id, server_id, datetime DESC, user_name NULLS LAST
"""


def inactive_members(user_guild: DataFrame, voice_users: DataFrame,
                     as_of: _dt.date | str, days: int = 7) -> DataFrame:
    """Current members without voice on their server in the days before as_of."""
    current = latest_roster_rows(user_guild)
    order = F.struct((-F.unix_micros("datetime")).alias("newest"),
                     F.col("user_name").isNull(), F.col("user_name"))
    members = current.groupBy("server_id", "user_id").agg(
        F.min_by("user_name", order).alias("user_name"))
    end = _date(as_of).cast("timestamp")
    start = F.date_sub(_date(as_of), days).cast("timestamp")
    recent = on_dates(voice_users, F.date_sub(_date(as_of), days), _date(as_of)).filter(
        (F.col("datetime") >= start) & (F.col("datetime") < end))
    # Reduce the voice history to one row per (server, user) first: the
    # maximum combines map-side, so the join never shuffles raw samples.
    last_voice = voice_users.groupBy("server_id", "user_id").agg(
        F.max("datetime").alias("last_voice_at"))
    return (
        members.join(recent.select("server_id", "user_id"), ["server_id", "user_id"], "left_anti")
        .join(last_voice, ["server_id", "user_id"], "left")
        .select("server_id", "user_id", "user_name", "last_voice_at")
    )


def inactive_members_sql(as_of: str, days: int = 7) -> str:
    return f"""
WITH d AS (SELECT *, CAST(datetime AS DATE) AS day FROM user_guild),
l AS (SELECT server_id, max(day) AS day FROM d GROUP BY 1),
cur AS (
    SELECT DISTINCT ON (server_id, user_id) server_id, user_id, user_name
    FROM d JOIN l USING (server_id, day)
    ORDER BY server_id, user_id, datetime DESC, user_name NULLS LAST
)
SELECT c.server_id, c.user_id, c.user_name,
       (SELECT max(datetime) FROM voice_users v WHERE v.server_id = c.server_id AND v.user_id = c.user_id) AS last_voice_at
FROM cur c
WHERE NOT EXISTS (
    SELECT 1 FROM voice_users v WHERE v.server_id = c.server_id AND v.user_id = c.user_id
      AND v.datetime >= CAST({as_of} - INTERVAL {int(days)} DAY AS TIMESTAMPTZ)
      AND v.datetime < CAST({as_of} AS TIMESTAMPTZ))
"""


def first_voice_after_join(user_guild: DataFrame, voice_users: DataFrame) -> DataFrame:
    """Time from joining a server to the first voice sample there.

    Voice is first reduced to each (user, server, day)'s first and last
    sample, which combines map-side (about 48 samples a day become one
    row), so the join with the memberships never shuffles the raw voice
    history. Only a membership that starts in the middle of a sampled day
    needs that day's raw samples; those few keys are looked up exactly.
    """
    memberships = user_guild.groupBy("user_id", "server_id").agg(
        F.max(F.struct("datetime", "joined_at")).getField("joined_at").alias("joined_at")
    ).filter(F.col("joined_at").isNotNull()).withColumn("join_day", utc_date("joined_at"))
    daily = voice_users.groupBy("user_id", "server_id", utc_date("datetime").alias("day")).agg(
        F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    days = daily.join(memberships, ["user_id", "server_id"]).filter(F.col("day") >= F.col("join_day"))
    whole_day = days.filter((F.col("day") > F.col("join_day")) | (F.col("lo") >= F.col("joined_at")))
    easy = whole_day.select("user_id", "server_id", F.col("lo").alias("v_at"))
    split = days.filter((F.col("day") == F.col("join_day")) & (F.col("lo") < F.col("joined_at"))
                        & (F.col("hi") >= F.col("joined_at"))).select("user_id", "server_id", "day", "joined_at")
    hard = (voice_users.withColumn("day", utc_date("datetime"))
            .join(split, ["user_id", "server_id", "day"])
            .filter(F.col("datetime") >= F.col("joined_at"))
            .select("user_id", "server_id", F.col("datetime").alias("v_at")))
    first = easy.unionByName(hard).groupBy("user_id", "server_id").agg(
        F.min("v_at").alias("first_voice_at"))
    minutes = F.floor((F.unix_micros("first_voice_at") - F.unix_micros("joined_at")) / F.lit(60_000_000))
    return memberships.join(first, ["user_id", "server_id"], "left").select(
        "user_id", "server_id", "joined_at", "first_voice_at",
        minutes.cast("bigint").alias("minutes_to_voice"),
    )


FIRST_VOICE_AFTER_JOIN_SQL = """
WITH m AS (
    SELECT user_id, server_id,
           arg_max_null(joined_at, (datetime, coalesce(joined_at, TIMESTAMPTZ '0001-01-01'))) AS joined_at
    FROM user_guild GROUP BY 1, 2
),
f AS (
    SELECT m.user_id, m.server_id, min(v.datetime) AS first_voice_at
    FROM m JOIN voice_users v ON v.user_id = m.user_id AND v.server_id = m.server_id
    WHERE v.datetime >= m.joined_at GROUP BY 1, 2
)
SELECT m.user_id, m.server_id, m.joined_at, f.first_voice_at,
       CAST(floor((epoch_us(f.first_voice_at) - epoch_us(m.joined_at)) / 60000000) AS BIGINT) AS minutes_to_voice
FROM m LEFT JOIN f USING (user_id, server_id)
WHERE m.joined_at IS NOT NULL
"""


def user_detail(user_guild: DataFrame, voice_users: DataFrame, user_id: int) -> DataFrame:
    """Per-server roles, name, voice ticks and last voice sample of one user."""
    ug = user_guild.filter(F.col("user_id") == F.lit(user_id))
    vu = voice_users.filter(F.col("user_id") == F.lit(user_id))
    order = F.struct((-F.unix_micros("datetime")).alias("newest"),
                     F.col("user_role_name").isNull(), F.col("user_role_name"),
                     F.col("user_name").isNull(), F.col("user_name"))
    roster = ug.groupBy("server_id").agg(
        F.min_by(F.struct("user_name", "user_role_name", "datetime"), order).alias("r")
    ).select("server_id", "r.user_name", F.col("r.user_role_name").alias("roles"),
             F.col("r.datetime").alias("last_roster_at"))
    voice = vu.groupBy("server_id").agg(
        F.countDistinct("datetime").alias("voice_ticks"),
        F.max("datetime").alias("last_voice_at"),
    )
    return roster.join(voice, "server_id", "full").select(
        "server_id", "user_name", "roles", "last_roster_at",
        F.coalesce("voice_ticks", F.lit(0)).cast("bigint").alias("voice_ticks"),
        "last_voice_at",
    )


def user_detail_sql(user_id: str) -> str:
    return f"""
WITH r AS (
    SELECT DISTINCT ON (server_id) server_id, user_name, user_role_name AS roles, datetime AS last_roster_at
    FROM user_guild WHERE user_id = {user_id}
    ORDER BY server_id, datetime DESC, user_role_name NULLS LAST, user_name NULLS LAST
),
v AS (
    SELECT server_id, count(DISTINCT datetime) AS voice_ticks, max(datetime) AS last_voice_at
    FROM voice_users WHERE user_id = {user_id} GROUP BY 1
)
SELECT coalesce(r.server_id, v.server_id) AS server_id, r.user_name, r.roles, r.last_roster_at,
       coalesce(v.voice_ticks, 0) AS voice_ticks, v.last_voice_at
FROM r FULL JOIN v ON r.server_id = v.server_id
"""


def member_migration_flows(user_guild: DataFrame, from_date: _dt.date | str,
                           to_date: _dt.date | str) -> DataFrame:
    """Users who left one server and joined another between two roster dates."""
    on_from = (on_dates(user_guild, _date(from_date), _date(from_date))
               .select("user_id", "server_id").distinct())
    on_to = on_dates(user_guild, _date(to_date), _date(to_date)).select("user_id", "server_id").distinct()
    both = on_from.select("server_id").distinct().join(
        on_to.select("server_id").distinct(), "server_id")
    on_from = on_from.join(both, "server_id", "left_semi")
    on_to = on_to.join(both, "server_id", "left_semi")
    left = on_from.join(on_to, ["user_id", "server_id"], "left_anti").withColumnRenamed(
        "server_id", "from_server")
    joined = on_to.join(on_from, ["user_id", "server_id"], "left_anti").withColumnRenamed(
        "server_id", "to_server")
    return left.join(joined, "user_id").groupBy("from_server", "to_server").agg(
        F.count("*").alias("users"))


def member_migration_flows_sql(from_date: str, to_date: str) -> str:
    return f"""
WITH f AS (SELECT DISTINCT user_id, server_id FROM user_guild WHERE CAST(datetime AS DATE) = {from_date}),
t AS (SELECT DISTINCT user_id, server_id FROM user_guild WHERE CAST(datetime AS DATE) = {to_date}),
b AS (SELECT DISTINCT server_id FROM f INTERSECT SELECT DISTINCT server_id FROM t),
l AS (SELECT * FROM f WHERE server_id IN (SELECT server_id FROM b)
      AND (user_id, server_id) NOT IN (SELECT (user_id, server_id) FROM t)),
j AS (SELECT * FROM t WHERE server_id IN (SELECT server_id FROM b)
      AND (user_id, server_id) NOT IN (SELECT (user_id, server_id) FROM f))
SELECT l.server_id AS from_server, j.server_id AS to_server, count(*) AS users
FROM l JOIN j USING (user_id) GROUP BY 1, 2
"""


DISPLAY_NAME_HISTORY_SQL = """
SELECT user_id, string_agg(DISTINCT user_display_name, ', ' ORDER BY user_display_name) AS display_names
FROM user_guild GROUP BY user_id
"""

LATEST_USER_PROFILE_SQL = """
SELECT DISTINCT ON (user_id) user_id, user_name, avatar, datetime FROM user_guild
ORDER BY user_id, datetime DESC, server_id, user_name NULLS LAST, avatar NULLS LAST
"""
