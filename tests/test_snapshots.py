"""Snapshot flattening on small made-up snapshots and channel lists."""

import datetime as dt
import json

from guildlens.sources import snapshots
from guildlens.tables import CHANNEL_RESPONSES, SERVER_SNAPSHOTS

T0 = dt.datetime(2024, 3, 1, 12, 0, 40)


def _snap(server, collector="alpha", at=T0, channels=(), members=(), count=10):
    return (at, collector, server, f"s{server}", count, "en-US", dt.datetime(2020, 1, 1), None, 1,
            [(cid, list(ids) if ids is not None else None) for cid, ids in channels],
            [(mid, [(t, n) for t, n in acts] if acts is not None else None) for mid, acts in members])


def _resp(server, body, status=200, at=T0):
    return (at, str(server), 1, status, body)


def _channels(*items):
    return json.dumps([{"id": str(i), "type": t, "name": n, "position": 0} for i, t, n in items])


def test_voice_rows_only_for_listed_voice_channels(spark):
    snaps = spark.createDataFrame([
        _snap(1, channels=[(10, [100, 101]), (11, [102]), (12, []), (13, [103]), (14, None)]),
    ], SERVER_SNAPSHOTS)
    resp = spark.createDataFrame([
        _resp(1, _channels((10, 2, "Raid "), (11, 0, "text"), (12, 2, "Empty"), (99, 2, "Absent"))),
        _resp(1, '{"message": "You are being rate limited."}', status=429),
        _resp(1, None, status=502),
    ], CHANNEL_RESPONSES)
    got = sorted(tuple(r) for r in snapshots.snapshot_ingest(snaps, resp).collect())
    minute = dt.datetime(2024, 3, 1, 12, 0)
    assert got == [(minute, 100, 1, "Raid ", 10), (minute, 101, 1, "Raid ", 10)]


def test_channel_list_ignores_errors_and_other_types(spark):
    resp = spark.createDataFrame([
        _resp(1, _channels((10, 2, "A"), (11, 13, "Stage"), (12, 4, "Cat"))),
        _resp(2, '{"id": "5", "type": 2, "name": "object, not array"}'),
        _resp(3, "not json"),
        _resp(4, json.dumps([{"id": "7", "name": "no type"}])),
    ], CHANNEL_RESPONSES)
    got = [(r.server_id, r.voice_id, r.voice_name) for r in snapshots.voice_channel_list(resp).collect()]
    assert got == [(1, 10, "A")]


def test_playing_games_trim_order_and_repeats(spark):
    members = [
        (1, [("playing", " Go "), ("listening", "Radio"), ("playing", "Chess")]),
        (2, [("playing", "  "), ("playing", None)]),
        (3, None),
    ]
    snaps = spark.createDataFrame([_snap(1, members=members), _snap(2, members=members[:1])],
                                  SERVER_SNAPSHOTS)
    got = [(r.user_id, r.user_activity_name) for r in snapshots.playing_games(snaps).collect()]
    assert sorted(got) == [(1, "Go, Chess"), (1, "Go, Chess")]


def test_snapshot_members_channel_and_counts(spark):
    snaps = spark.createDataFrame([
        _snap(1, channels=[(20, [5]), (10, [5, 6])],
              members=[(5, [("playing", "X")]), (6, []), (7, None)]),
    ], SERVER_SNAPSHOTS)
    got = {r.user_id: r for r in snapshots.snapshot_members(snaps).collect()}
    assert got[5].voice_id == 10 and got[5].activities == 1 and got[5].playing == "X"
    assert got[6].voice_id == 10 and got[6].activities == 0 and got[6].playing is None
    assert got[7].voice_id is None and got[7].activities == 0


def test_collector_overlap(spark):
    a = _snap(1, "alpha", members=[(5, []), (6, [])], count=10)
    b = _snap(1, "beta", at=T0 + dt.timedelta(seconds=10), members=[(6, []), (5, [])], count=11)
    c = _snap(2, "alpha", members=[(5, [])])
    snaps = spark.createDataFrame([a, b, c], SERVER_SNAPSHOTS)
    rows = snapshots.collector_overlap(snaps).collect()
    assert [(r.server_id, r.collectors, r.same_size, r.same_members) for r in rows] == [(1, 2, False, True)]


def test_sizes_and_profiles(spark):
    snaps = spark.createDataFrame([_snap(1, "alpha", count=None), _snap(1, "beta", count=None)],
                                  SERVER_SNAPSHOTS)
    sizes = snapshots.server_sizes_from_snapshots(snaps).collect()
    assert len(sizes) == 2 and all(r.member_count is None for r in sizes)
    prof = snapshots.server_profile_ingest(snaps).collect()
    assert len(prof) == 1 and prof[0].server_name == "s1" and prof[0].vanity_url is None


def test_tracked_servers_and_collector_union(spark):
    from pyspark.sql import functions as F

    snaps = spark.createDataFrame([_snap(1), _snap(2), _snap(3)], SERVER_SNAPSHOTS)
    sizes = snapshots.server_sizes_from_snapshots(snaps)
    assert sorted(r.server_id for r in snapshots.tracked_servers(sizes, " 1, 3 ,").collect()) == [1, 3]
    assert snapshots.tracked_servers(sizes, " ").count() == 0
    both = snapshots.union_collectors(sizes, sizes.withColumn("member_count", F.lit(11).cast("bigint")))
    assert both.count() == 6
    assert snapshots.union_collectors(sizes, sizes, ["datetime", "server_id"]).count() == 3


def test_collector_runs_log_what_each_run_adds(spark, tmp_path):
    from guildlens.sources.collector_runs import collector_runs

    later = T0 + dt.timedelta(minutes=30)
    room, games = [(10, [100, 101])], [(100, [("playing", "Chess")])]
    snaps = spark.createDataFrame([
        _snap(1, "alpha", channels=room, members=games), _snap(2, "alpha", channels=room),
        _snap(1, "beta", channels=room, members=games), _snap(1, "beta", at=later, channels=room),
    ], SERVER_SNAPSHOTS)
    lists = spark.createDataFrame([_resp(i, _channels((10, 2, "A")), at=at) for i in (1, 2) for at in (T0, later)],
                                  CHANNEL_RESPONSES)
    stored = {"voice_users": spark.range(5), "server_info": spark.range(0), "user_activity": spark.range(1)}
    for _ in range(2):  # running again replaces the same runs
        got = collector_runs(snaps, lists, stored, str(tmp_path), {"alpha": " 2 ,", "beta": ""}).orderBy("datetime", "collector")
        assert [tuple(r)[1:] for r in got.collect()] == [
            ("alpha", 2, 2, 1, 7, 2, 2), ("beta", 0, 1, 1, 7, 3, 3), ("beta", 0, 1, 0, 7, 4, 3)]
    every = collector_runs(snaps, lists, stored, str(tmp_path / "all")).orderBy("datetime", "collector").collect()
    assert [r.voice_rows for r in every] == [4, 2, 2]


def test_run_stamps(spark):
    from guildlens.functions import parse_run_stamp

    df = spark.createDataFrame([("05-03-2024 12:30",), ("2024-03-05 12:30",), ("5 March",)], "s string")
    got = [r[0] for r in df.select(parse_run_stamp("s")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 12, 30), dt.datetime(2024, 3, 5, 12, 30), None]


def test_channel_list_with_text_after_the_array_is_malformed(spark):
    body = '[{"id": "5", "type": 2, "name": "Lobby"}]'
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1), "1", 200, b) for b in (body, body + " trailing")],
                                 "captured_at timestamp, guild_id string, status int, body string")
    assert snapshots.voice_channel_list(rows).count() == 1
