"""The cross-server overlap report and the lookups it is built from.

The report lists members of a *home* server who hold a role on a classified
*peer* server (one with a faction in the current season), together with
their recent voice activity on that peer.

Plan, chosen for scale:

* Every "latest" value (home roster date, global roster date, current
  season) is a scalar subquery, so nothing is collected to the driver.
* Voice rows are aggregated once per (user, server) with conditional
  aggregates (window membership, both digests, last date) instead of
  joining the voice table to itself; the voice scan is first semi-joined
  to the pairs, which are small next to the voice history.
* All lookups (first voice date per server, latest profile and name
  history per user) are hash aggregates with map-side partial
  aggregation, so a hot server or user never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import day_text, hour_text, on_dates, sorted_distinct_join, utc_date
from ..functions.columns import PARTITION_DATE

REPORT_COLUMNS = (
    "user_name", "datetime_s2_role", "server1_roles", "server2_roles", "server2_name",
    "server1_joined_at", "server2_joined_at", "voice_yesterday_hour_utc",
    "voice_last_7_days_utc", "faction", "min_date_info_server2_at", "clan_name",
    "server_language", "user_id", "server2_server_id", "last_voice",
    "count_common_server", "avatar",
)

# Days of voice history the report looks back over, ending at midnight of as_of.
WINDOW_DAYS = 7


def _date_lit(d: _dt.date | str) -> Column:
    return F.to_date(F.lit(str(d)))


def _latest_day(rows: DataFrame) -> Column:
    """The newest UTC date, read from the partition column where the table has one."""
    day = F.col(PARTITION_DATE) if PARTITION_DATE in rows.columns else utc_date("datetime")
    return rows.agg(F.max(day)).scalar()


def current_season(server_full_info: DataFrame) -> DataFrame:
    """Dimension rows of the single global maximum season."""
    top = server_full_info.agg(F.max("season")).scalar()
    return server_full_info.filter(F.col("season") == top)


def current_season_servers(server_full_info: DataFrame) -> DataFrame:
    """The dimension at the current season, distinct rows, with a faction flag."""
    return (
        current_season(server_full_info)
        .distinct()
        .select(
            "server_id", "server_name", "language", "faction", "clan_name", "season",
            "datetime", "created_at", "vanity_url", "owner_id",
            F.col("faction").isNotNull().alias("classified"),
        )
    )


def _has_roles(c: str = "user_role_name") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def home_cohort(user_guild: DataFrame, server_full_info: DataFrame,
                home_id: int, excluded_id: int) -> DataFrame:
    """Role-holding home members at the home server's latest roster date."""
    home = user_guild.filter(F.col("server_id") == F.lit(home_id))
    latest = _latest_day(home)
    names = (
        current_season(server_full_info)
        .filter(F.col("server_id") == F.lit(home_id))
        .select("server_id", "server_name")
    )
    members = (
        on_dates(home, latest, latest).withColumn("snapshot_date", utc_date("datetime"))
        .filter((F.col("user_id") != F.lit(excluded_id)) & _has_roles())
        .select("snapshot_date", "user_id", "user_role_name", "server_id", "joined_at")
    )
    return (
        members.join(names, "server_id", "left")
        .select("snapshot_date", "user_id", "user_role_name", "server_id",
                "server_name", "joined_at")
        .distinct()
    )


def peer_cohort(user_guild: DataFrame, server_full_info: DataFrame,
                home_id: int, excluded_id: int) -> DataFrame:
    """Role-holding members of classified peer servers at the global latest date."""
    latest = _latest_day(user_guild)
    classified = (
        current_season(server_full_info)
        .filter(F.col("faction").isNotNull())
        .select("server_id", "server_name", F.col("language").alias("server_language"),
                "faction", "clan_name")
    )
    members = (
        on_dates(user_guild, latest, latest).withColumn("snapshot_date", utc_date("datetime"))
        .filter((F.col("server_id") != F.lit(home_id))
                & (F.col("user_id") != F.lit(excluded_id)) & _has_roles())
        .select("snapshot_date", "user_id", "user_role_name", "server_id", "joined_at")
    )
    return (
        members.join(classified, "server_id", "inner")
        .select("snapshot_date", "user_id", "user_role_name", "server_id", "server_name",
                "joined_at", "server_language", "faction", "clan_name")
        .distinct()
    )


def membership_overlap_pairs(user_guild: DataFrame, server_full_info: DataFrame,
                             home_id: int, excluded_id: int) -> DataFrame:
    """Home members paired with each classified peer where they hold a role.

    Pairs match on roster date and user, so a home roster that lags the
    global latest date yields no pair at all.
    """
    home = home_cohort(user_guild, server_full_info, home_id, excluded_id).select(
        "snapshot_date", "user_id",
        F.col("user_role_name").alias("server1_roles"),
        F.col("joined_at").alias("server1_joined_at"),
    )
    peers = peer_cohort(user_guild, server_full_info, home_id, excluded_id).select(
        "snapshot_date", "user_id",
        F.col("server_id").alias("server2_server_id"),
        F.col("user_role_name").alias("server2_roles"),
        F.col("server_name").alias("server2_name"),
        F.col("joined_at").alias("server2_joined_at"),
        "faction", "clan_name", "server_language",
    )
    return (
        home.join(peers, ["snapshot_date", "user_id"], "inner")
        .select("snapshot_date", "user_id", "server1_roles", "server1_joined_at",
                "server2_server_id", "server2_roles", "server2_name", "server2_joined_at",
                "faction", "clan_name", "server_language")
        .distinct()
    )


def display_name_history(user_guild: DataFrame) -> DataFrame:
    """Each user's distinct display names, sorted by code point, joined by ', '."""
    return user_guild.groupBy("user_id").agg(
        sorted_distinct_join("user_display_name", ", ").alias("display_names")
    )


def first_voice_date(voice_users: DataFrame) -> DataFrame:
    """Each server's first observed voice date over the whole history."""
    return voice_users.groupBy("server_id").agg(
        utc_date(F.min("datetime")).alias("first_voice_date")
    )


def latest_user_profile(user_guild: DataFrame) -> DataFrame:
    """Name and avatar from each user's newest roster row on any server.

    Newest datetime wins; ties go to the smallest server_id, then user_name,
    then avatar, NULLs last. Expressed as ``min_by`` over an ordering struct,
    a hash aggregate that combines partially before the shuffle.
    """
    order = F.struct(
        (-F.unix_micros("datetime")).alias("newest"),
        F.col("server_id"),
        F.col("user_name").isNull(), F.col("user_name"),
        F.col("avatar").isNull(), F.col("avatar"),
    )
    picked = F.min_by(F.struct("user_name", "avatar", "datetime"), order)
    return (
        user_guild.groupBy("user_id").agg(picked.alias("p"))
        .select("user_id", "p.user_name", "p.avatar", "p.datetime")
    )


def pair_voice_summary(voice_users: DataFrame, as_of: _dt.date | str | Column,
                       digest_day: _dt.date | str | Column) -> DataFrame:
    """Per (user, server): window membership, hour and day digests, last date.

    The window is [as_of - 7 days 00:00, as_of 00:00], both ends inclusive,
    compared on the timestamp (a sample at 00:30 of as_of is outside).
    """
    as_of = as_of if isinstance(as_of, Column) else _date_lit(as_of)
    digest_day = digest_day if isinstance(digest_day, Column) else _date_lit(digest_day)
    start = F.date_sub(as_of, WINDOW_DAYS).cast("timestamp")
    end = as_of.cast("timestamp")
    in_window = F.col("datetime").between(start, end)
    on_digest_day = utc_date("datetime") == digest_day
    name = F.col("voice_name")
    return voice_users.groupBy("user_id", "server_id").agg(
        F.max(in_window).alias("has_recent"),
        sorted_distinct_join(
            F.when(on_digest_day, F.concat(hour_text("datetime"), F.lit(": "), name)), "\n"
        ).alias("hour_digest"),
        sorted_distinct_join(
            F.when(in_window, F.concat(day_text("datetime"), F.lit(": "), name)), "\n"
        ).alias("day_digest"),
        utc_date(F.max(F.when(in_window, F.col("datetime")))).alias("last_voice"),
    )


def _report_rows(user_guild: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
                 home_id: int, excluded_id: int, as_of: _dt.date | str) -> DataFrame:
    pairs = membership_overlap_pairs(user_guild, server_full_info, home_id, excluded_id)
    roster_day = _latest_day(user_guild)

    # Every lookup is restricted to the home cohort's users: a filtered scan
    # of one server's roster (the home id is pushed into the Parquet scan),
    # cheap to repeat, so the pairs themselves are planned only once.
    # The ids of one server's members fit in every task, which spares shuffling
    # the whole voice and roster history to find their rows.
    home_users = F.broadcast(
        home_cohort(user_guild, server_full_info, home_id, excluded_id).select("user_id").distinct())
    peer_voice = (voice_users.filter(F.col("server_id") != F.lit(home_id))
                  .join(home_users, "user_id", "left_semi"))
    summary = pair_voice_summary(peer_voice, as_of, F.date_sub(roster_day, 1)).select(
        "user_id", F.col("server_id").alias("server2_server_id"),
        "has_recent", "hour_digest", "day_digest", "last_voice",
        F.lit(True).alias("has_voice"),
    )
    home_rows = user_guild.join(home_users, "user_id", "left_semi")
    profile = latest_user_profile(home_rows)
    names = display_name_history(home_rows)
    first_voice = first_voice_date(voice_users).withColumnRenamed("server_id", "server2_server_id")

    # A single-space role text hides the pair's voice history (but not its
    # previous-day digest), so such pairs count as never in voice.
    blank_roles = F.col("server2_roles") == " "
    rows = (
        pairs.join(summary, ["user_id", "server2_server_id"], "left")
        .filter(blank_roles | F.col("has_voice").isNull() | F.col("has_recent"))
        .join(first_voice, "server2_server_id", "left")
        .join(profile.select("user_id", F.col("user_name").alias("profile_name"), "avatar"),
              "user_id", "left")
        .join(names, "user_id", "left")
        .select(
            F.concat(F.coalesce("profile_name", F.lit(" ")), F.lit("\n"),
                     F.coalesce("display_names", F.lit(" "))).alias("user_name"),
            F.col("snapshot_date").alias("datetime_s2_role"),
            "server1_roles", "server2_roles", "server2_name",
            utc_date("server1_joined_at").alias("server1_joined_at"),
            utc_date("server2_joined_at").alias("server2_joined_at"),
            F.col("hour_digest").alias("voice_yesterday_hour_utc"),
            F.when(~blank_roles, F.col("day_digest")).alias("voice_last_7_days_utc"),
            "faction",
            F.col("first_voice_date").alias("min_date_info_server2_at"),
            "clan_name", "server_language", "user_id", "server2_server_id",
            F.when(~blank_roles, F.col("last_voice")).alias("last_voice"),
            "avatar",
        )
    )
    # Rows per peer server name, counted before the final DISTINCT; a NULL
    # name counts 0. One window partition holds the report rows of one peer
    # name, at most one per home member, and spills if it must.
    rows = rows.withColumn("count_common_server",
                           F.count("server2_name").over(Window.partitionBy("server2_name")))
    return rows.select(*REPORT_COLUMNS).distinct()


def report_order() -> list[Column]:
    """The report's row order, NULLs last, with ids as final tie-breakers."""
    return [
        F.col("count_common_server").desc_nulls_last(),
        F.col("server2_name").asc_nulls_last(),
        F.col("voice_yesterday_hour_utc").asc_nulls_last(),
        F.col("voice_last_7_days_utc").asc_nulls_last(),
        F.col("user_name").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("server2_server_id").asc_nulls_last(),
        # Rows equal in all of the above differ elsewhere; order them fully
        # so the report (and its preview) is deterministic.
        F.col("datetime_s2_role").asc_nulls_last(),
        F.col("server1_roles").asc_nulls_last(),
        F.col("server2_roles").asc_nulls_last(),
        F.col("server1_joined_at").asc_nulls_last(),
        F.col("server2_joined_at").asc_nulls_last(),
        F.col("faction").asc_nulls_last(),
        F.col("min_date_info_server2_at").asc_nulls_last(),
        F.col("clan_name").asc_nulls_last(),
        F.col("server_language").asc_nulls_last(),
        F.col("last_voice").asc_nulls_last(),
        F.col("avatar").asc_nulls_last(),
    ]


def overlap_report(user_guild: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
                   home_id: int, excluded_id: int, as_of: _dt.date | str) -> DataFrame:
    """The ordered 18-column overlap report."""
    rows = _report_rows(user_guild, voice_users, server_full_info, home_id, excluded_id, as_of)
    return rows.orderBy(*report_order())


def _pairs_at(user_guild: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
              home_id: int, excluded_id: int, day: _dt.date) -> DataFrame:
    """The report's pairs as it stood on a day, with their names and roles as one struct ``r``."""
    rows = _report_rows(user_guild.filter(utc_date("datetime") <= F.lit(day)),
                        voice_users.filter(F.col("datetime") <= F.lit(day).cast("timestamp")),
                        server_full_info, home_id, excluded_id, day)
    return rows.groupBy("user_id", "server2_server_id").agg(F.struct(
        F.min("user_name").alias("user_name"), F.min("server2_name").alias("server2_name"),
        sorted_distinct_join("server2_roles", "\n").alias("roles")).alias("r"))


def report_changes(user_guild: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
                   home_id: int, excluded_id: int, from_date: _dt.date, to_date: _dt.date) -> DataFrame:
    """Pairs of user and peer server that are new, gone or have other roles between two days' reports.

    Each report sees only the rosters and samples that its day had. Names come
    from the later report, or from the earlier one if the pair is gone.
    """
    pair = ["user_id", "server2_server_id"]
    before, after = (_pairs_at(user_guild, voice_users, server_full_info, home_id, excluded_id, day)
                     .withColumnRenamed("r", name) for day, name in ((from_date, "b"), (to_date, "a")))
    change = (F.when(F.col("b").isNull(), "new").when(F.col("a").isNull(), "gone")
              .when(~F.col("a.roles").eqNullSafe(F.col("b.roles")), "roles"))
    named = F.when(F.col("a").isNotNull(), F.col("a")).otherwise(F.col("b"))
    return before.join(after, pair, "full").withColumns({"change": change, "n": named}).filter("change IS NOT NULL").select(
        *pair, "change", "n.user_name", "n.server2_name", F.col("b.roles").alias("roles_before"), F.col("a.roles").alias("roles_after"))


def report_preview(user_guild: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
                   home_id: int, excluded_id: int, as_of: _dt.date | str, n: int = 5) -> DataFrame:
    """The first n rows of the ordered report (a top-n, not a full sort)."""
    rows = _report_rows(user_guild, voice_users, server_full_info, home_id, excluded_id, as_of)
    return rows.orderBy(*report_order()).limit(n).select(
        "user_name", "server2_name", "user_id", "server2_server_id",
        "count_common_server", "last_voice",
    )


CURRENT_SEASON_SERVERS_SQL = """
SELECT DISTINCT server_id, server_name, language, faction, clan_name, season, datetime, created_at,
       vanity_url, owner_id, faction IS NOT NULL AS classified
FROM server_full_info WHERE season = (SELECT max(season) FROM server_full_info)
"""


def pair_voice_summary_sql(as_of: str, digest_day: str) -> str:
    """Reference SQL (DuckDB); the arguments are SQL date expressions."""
    return f"""
WITH v AS (
    SELECT *, datetime BETWEEN CAST({as_of} - INTERVAL 7 DAY AS TIMESTAMPTZ)
                           AND CAST({as_of} AS TIMESTAMPTZ) AS w
    FROM voice_users
),
d AS (
    SELECT *,
           CASE WHEN CAST(datetime AS DATE) = {digest_day}
                THEN strftime(datetime, '%Y-%m-%d %H:00:00') || ': ' || voice_name END AS h,
           CASE WHEN w THEN strftime(datetime, '%Y-%m-%d') || ': ' || voice_name END AS dd
    FROM v
)
SELECT user_id, server_id, bool_or(w) AS has_recent,
       string_agg(DISTINCT h, chr(10) ORDER BY h) AS hour_digest,
       string_agg(DISTINCT dd, chr(10) ORDER BY dd) AS day_digest,
       CAST(max(CASE WHEN w THEN datetime END) AS DATE) AS last_voice
FROM d GROUP BY user_id, server_id
"""
