"""Hosts, changed totals and reports, new seasons, recovered presence and released copies."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from guildlens import jobs, params
from guildlens.operators import report
from guildlens.sources import release, seasons, voice_gaps, voice_totals
from guildlens.tables import LATE_VOICE_SAMPLES, SERVER_FULL_INFO, VOICE_USERS, Tables

T = dt.datetime(2024, 1, 1)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_totals_are_the_same_for_late_samples_in_any_batches(spark, tmp_path):
    stored = spark.createDataFrame([(at(m), u, 1, "v", 1) for m in (0, 30, 2000, 20000) for u in (1, 2)], VOICE_USERS)
    late = [(T, at(m), u, s, "w", 1) for m, u, s in ((30, 3, 1), (60, 1, 2), (0, 1, 1), (9000, 5, 1), (60, 1, 2), (20001, 1, 1))]
    frame = lambda rows: spark.createDataFrame(rows, LATE_VOICE_SAMPLES)
    results = []
    for name, batches in {"one": [late], "two": [late[3:], late[:3], late[:3]]}.items():
        root = str(tmp_path / name)
        changes = [voice_totals.refresh(stored, frame(batch), root) for batch in batches]
        assert changes[0].count() > 0 and (len(batches) == 1 or changes[-1].count() == 0)
        results.append(sorted(map(str, voice_totals.read_totals(spark, root + "/totals").drop("start_date").collect())))
    fresh = voice_totals.voice_totals(stored.unionByName(frame(late).drop("received_at")), frame([]))
    want = sorted(map(str, fresh.select("period", "period_start", "server_id", F.col("users_after").alias("users"),
                                        F.col("samples_after").alias("samples")).collect()))
    assert results == [want, want]


def test_a_season_is_added_once_and_leaves_the_others(spark, small, tmp_path):
    t, path = Tables(spark, small), str(tmp_path / "seasons")
    season = seasons.next_season(t.server_full_info)
    for day in (1, 2):
        rows = seasons.open_season(t.server_full_info, t.server_snapshots, path, season, T + dt.timedelta(days=day))
        assert rows.select("datetime").distinct().first()[0] == T + dt.timedelta(days=day)
        assert rows.count() == rows.select("server_id").distinct().count() > 0
    standing = seasons.read_seasons(spark, path)
    old = standing.filter(F.col("season") < season)
    assert old.count() == t.server_full_info.count() and t.server_full_info.exceptAll(old).isEmpty()
    first = seasons.season_rollover(spark.createDataFrame([], SERVER_FULL_INFO), t.server_snapshots, 1, T)
    assert first.count() > 0 and first.filter("faction IS NOT NULL OR clan_name IS NOT NULL").isEmpty()


def test_recovered_presence_is_found_once(spark, small, tmp_path):
    t, path = Tables(spark, small), str(tmp_path / "voice")
    found = [voice_gaps.recover(t.server_snapshots, t.channel_responses, t.voice_users, path).count() for _ in range(2)]
    assert found[0] > 0 and found[1] == 0


def test_a_release_keeps_counts_and_hides_users(spark, small, tmp_path):
    t, root = Tables(spark, small), str(tmp_path / "release")
    tables = {name: getattr(t, name) for name in release.USERS_IN}
    users = release.research_release(tables, "made-up secret", root)
    voice = spark.read.parquet(f"{root}/voice_users.parquet")
    count = lambda df: sorted(tuple(r) for r in df.groupBy("server_id").agg(F.countDistinct("user_id"), F.count("*")).collect())
    assert count(voice) == count(t.voice_users)
    user, rows = t.voice_users.groupBy("user_id").count().first()
    name = hmac.new(b"made-up secret", str(user).encode(), hashlib.sha256).hexdigest()
    assert users.filter(F.col("user_ref") == name).first().voice_rows == rows == voice.filter(F.col("user_id") == name).count()
    roster = spark.read.parquet(f"{root}/user_guild.parquet")
    assert not set(release.LEFT_OUT) & set(roster.columns)
    joined = lambda v, g: v.select("user_id").distinct().join(g.select("user_id").distinct(), "user_id").count()
    assert joined(voice, roster) == joined(t.voice_users, t.user_guild)
    with pytest.raises(ValueError):
        release.research_release(tables, "", root)


def test_report_changes_between_two_days(spark, small):
    t = Tables(spark, small)
    p = params.report_params(t.voice_users, t.user_guild)
    days = params.last_roster_dates(t.user_guild, p.home_id)
    assert len(days) == 2
    changes = {d: {(r.user_id, r.server2_server_id): r for r in jobs.report_changes(spark, small, *d).collect()}
               for d in (tuple(days), tuple(reversed(days)))}
    there, back = changes.values()
    swap = {"new": "gone", "gone": "new", "roles": "roles"}
    assert there and {k: (swap[r.change], r.roles_after, r.roles_before) for k, r in there.items()} == {
        k: (r.change, r.roles_before, r.roles_after) for k, r in back.items()}
    pairs = []
    for day in days:
        rows = report.overlap_report(t.user_guild.filter(F.to_date("datetime") <= F.lit(day)),
                                     t.voice_users.filter(F.col("datetime") <= F.lit(day).cast("timestamp")),
                                     t.server_full_info, p.home_id, p.excluded_id, day)
        pairs.append({(r.user_id, r.server2_server_id) for r in rows.collect()})
    assert {k for k, r in there.items() if r.change == "new"} == pairs[1] - pairs[0]
    assert {k for k, r in there.items() if r.change == "gone"} == pairs[0] - pairs[1]
    assert jobs.report_changes(spark, small, days[0], days[0]).isEmpty()
