"""Periods of membership, repaired sessions, games in voice, forecasts and erasure, on small made-up rows."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from guildlens import jobs
from guildlens.operators import forecast, history
from guildlens.sources import erasure
from guildlens.tables import USER_GUILD, VOICE_USERS, Tables

T = dt.datetime(2024, 1, 1)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_every_load_can_be_rebuilt_from_the_periods(spark, data_dir, sf):
    rosters = Tables(spark, os.path.join(data_dir, sf)).user_guild
    periods = history.membership_history(rosters).cache()
    loads = rosters.select("server_id", "datetime").distinct()
    rebuilt = periods.join(loads, "server_id").filter(F.col("datetime").between(F.col("valid_from"), F.col("valid_to"))).select(USER_GUILD.names)
    want = rosters.distinct()
    assert rebuilt.count() == want.count() and rebuilt.exceptAll(want).isEmpty()
    server, load = loads.orderBy("server_id", "datetime").first()
    one = rosters.filter((F.col("server_id") == server) & (F.col("datetime") == load)).distinct()
    assert history.roster_at(periods, server, load).exceptAll(one).isEmpty()


def test_a_member_who_returns_has_two_periods(spark):
    row = lambda day, user, server=1: (T + dt.timedelta(days=day), user, server, "n", *[None] * 7)
    rows = [row(d, 1) for d in (0, 1, 3)] + [row(d, 2) for d in range(4)] + [row(2, 3, server=2)] + [row(0, 1)]
    got = {(r.user_id, r.valid_from.day, r.valid_to.day, r.loads, r.current)
           for r in history.membership_history(spark.createDataFrame(rows, USER_GUILD)).collect()}
    assert got == {(1, 1, 2, 2, False), (1, 4, 4, 1, True), (2, 1, 4, 4, True), (3, 3, 3, 1, True)}


def test_forecast_continues_a_repeating_week_and_ignores_later_samples(spark):
    hours, start = 24 * 7 * 4, T + dt.timedelta(hours=24 * 7 * 4)
    users = lambda h: (h % 168) % 5
    rows = [(at(60 * h + 1), u, 7, "v", 1) for h in range(hours) for u in range(users(h))]
    rows += [(at(60 * hours - 90), 1, 8, "v", 2)] + [(start + dt.timedelta(minutes=5), u, 9, "v", 3) for u in range(99)]
    got = forecast.voice_forecast(spark.createDataFrame(rows + rows[:50], VOICE_USERS), start).collect()
    assert Counter(r.server_id for r in got) == {7: 168, 8: 168}
    for r in got:
        h = int((r.hour_start - start).total_seconds() // 3600)
        new = {166: 1, 167: 0}.get(h, 0.5)  # a server two hours old: its own hours, else their mean
        assert 0 <= h < 168 and r.users_expected == pytest.approx(users(h) if r.server_id == 7 else new)


def test_forecast_trusts_the_last_week_more_after_a_lasting_change(spark):
    rows = [(at(60 * h), u, 7, "v", 1) for h in range(168 * 5) for u in range(2 if h < 168 * 3 else 10)]
    got = forecast.voice_forecast(spark.createDataFrame(rows, VOICE_USERS), T + dt.timedelta(weeks=5)).collect()
    assert all(r.users_expected > 9 for r in got)


def test_forgotten_users_are_nowhere_and_a_second_run_changes_nothing(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, base)
    owner = t.server_snapshots.first().owner_id
    users = [t.voice_users.first().user_id, t.user_activity.first().user_id, owner,
             t.server_snapshots.select(F.explode("members.id")).first()[0], -5]
    first = {r.table_name: r for r in jobs.forget_users(spark, base, users, f"{tmp_path}/a").collect()}
    assert set(first) == set(erasure.TABLES)
    for name, r in first.items():
        assert r.rows_before == getattr(t, name).count() and r.rows_after == r.rows_before - r.rows_removed
    left = Tables(spark, f"{tmp_path}/a")
    assert left.voice_users.exceptAll(t.voice_users.filter(~F.col("user_id").isin(users))).isEmpty()
    for name in erasure.TABLES:
        table = getattr(left, name)
        assert table.count() == first[name].rows_after
        texts = table.select(F.to_json(F.struct("*")).alias("j")).filter("j RLIKE '" + "|".join(rf"\\b{u}\\b" for u in users[:4]) + "'")
        assert texts.filter("j NOT LIKE '%file_path%'").isEmpty(), name
    assert first["server_snapshots"].rows_changed > 0 and first["voice_users"].rows_removed > 0
    again = jobs.forget_users(spark, f"{tmp_path}/a", users, f"{tmp_path}/b").collect()
    assert all(r.rows_removed == r.rows_changed == 0 for r in again)
