"""Default parameters of the scheduled jobs, derived from the tables.

The operators take their parameters explicitly. When a job runs on a
schedule without being told which server is home or which day to report
on, these rules pick them. Each is one small aggregate whose single-row
result comes back to the driver as a literal, so later filters can be
pushed into the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .functions import utc_date


@dataclass(frozen=True)
class ReportParams:
    home_id: int
    excluded_id: int
    as_of: _dt.date


def busiest_servers(voice_users: DataFrame, n: int = 2) -> list[int]:
    """Servers with the most voice samples, most first, ties to the smaller id."""
    top = (voice_users.groupBy("server_id").count()
           .orderBy(F.desc("count"), F.asc("server_id")).limit(n).collect())
    return [r["server_id"] for r in top]


def latest_roster_date(user_guild: DataFrame) -> _dt.date:
    return user_guild.agg(F.max(utc_date("datetime"))).first()[0]


def last_roster_dates(user_guild: DataFrame, server_id: int) -> list[_dt.date]:
    """The last two dates with a roster of the server, the earlier first."""
    days = user_guild.filter(F.col("server_id") == server_id).select(utc_date("datetime").alias("d")).distinct()
    return sorted(r.d for r in days.orderBy(F.desc("d")).limit(2).collect())


def first_roster_date(user_guild: DataFrame) -> _dt.date:
    return user_guild.agg(F.min(utc_date("datetime"))).first()[0]


def last_voice_time(voice_users: DataFrame) -> _dt.datetime:
    return voice_users.agg(F.max("datetime")).first()[0]


def collector_account(user_guild: DataFrame, home_id: int) -> int:
    """The account the collector runs under.

    The collector must be a member of every server it samples, so it is
    taken to be the home member (at the home server's latest roster date)
    who belongs to the most servers on that date; ties go to the smaller id.
    """
    home_day = (user_guild.filter(F.col("server_id") == home_id)
                .agg(F.max(utc_date("datetime"))).scalar())
    day_rows = user_guild.filter(utc_date("datetime") == home_day)
    home_members = day_rows.filter(F.col("server_id") == home_id).select("user_id").distinct()
    row = (day_rows.join(home_members, "user_id", "left_semi")
           .groupBy("user_id").agg(F.countDistinct("server_id").alias("servers"))
           .orderBy(F.desc("servers"), F.asc("user_id")).first())
    return row["user_id"] if row else -1


def report_params(voice_users: DataFrame, user_guild: DataFrame) -> ReportParams:
    """Home is the busiest voice server; the report runs on the latest roster date."""
    home_id = busiest_servers(voice_users, 1)[0]
    return ReportParams(
        home_id=home_id,
        excluded_id=collector_account(user_guild, home_id),
        as_of=latest_roster_date(user_guild),
    )


def most_active_voice_user(voice_users: DataFrame) -> int:
    row = (voice_users.groupBy("user_id").agg(F.countDistinct("datetime").alias("n"))
           .orderBy(F.desc("n"), F.asc("user_id")).first())
    return row["user_id"]


def hour_after_last_sample(voice_users: DataFrame) -> _dt.datetime:
    last = last_voice_time(voice_users) or _dt.datetime(1970, 1, 1)
    return last.replace(minute=0, second=0, microsecond=0) + _dt.timedelta(hours=1)


def last_voice_week(voice_users: DataFrame) -> tuple[_dt.date, _dt.date]:
    """The seven UTC dates ending with the last voice sample's date."""
    last = last_voice_time(voice_users).date()
    return last - _dt.timedelta(days=6), last


def last_voice_hours(voice_users: DataFrame) -> tuple[_dt.datetime, _dt.datetime]:
    """[start, end) on hour boundaries spanning the last seven sampled days."""
    first_day, last_day = last_voice_week(voice_users)
    start = _dt.datetime.combine(first_day, _dt.time())
    end = _dt.datetime.combine(last_day + _dt.timedelta(days=1), _dt.time())
    return start, end


# The same defaults as SQL expressions (DuckDB), for reference queries.
BUSIEST_SERVER_SQL = (
    "(SELECT server_id FROM voice_users GROUP BY server_id "
    "ORDER BY count(*) DESC, server_id LIMIT 1)")
SECOND_BUSIEST_SERVER_SQL = (
    "(SELECT server_id FROM voice_users GROUP BY server_id "
    "ORDER BY count(*) DESC, server_id LIMIT 1 OFFSET 1)")
LATEST_ROSTER_DATE_SQL = "(SELECT max(CAST(datetime AS DATE)) FROM user_guild)"
FIRST_ROSTER_DATE_SQL = "(SELECT min(CAST(datetime AS DATE)) FROM user_guild)"
LAST_VOICE_DATE_SQL = "(SELECT max(CAST(datetime AS DATE)) FROM voice_users)"
MOST_ACTIVE_VOICE_USER_SQL = (
    "(SELECT user_id FROM voice_users GROUP BY user_id "
    "ORDER BY count(DISTINCT datetime) DESC, user_id LIMIT 1)")
