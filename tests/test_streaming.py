"""Streams equal their batch results across restarts, replays and late files."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from guildlens.operators.games import game_rows
from guildlens.sources import snapshots
from guildlens.streaming import aggregates, common, ingest
from guildlens.tables import read_table

from .helpers import assert_same_rows, rows_of_spark

DAYS = [dt.date(2026, 11, d) for d in range(5, 12)]


def _land(src_base, dst_base, name, parts):
    """Write ``parts`` (row filters of the source table) as separate files."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    folder = os.path.join(dst_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, mask in enumerate(parts):
        pq.write_table(table.filter(mask(table)), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _on_day(col, day):
    return lambda t: pc.equal(pc.cast(t[col], "date32"), day)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _voice_days(data_dir, base, days):
    _land(os.path.join(data_dir, "sf0.01"), base, "voice_users", [_on_day("datetime", d) for d in days])


def test_hourly_online_survives_restart_replay_and_late_files(spark, data_dir, tmp_path):
    base, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _voice_days(data_dir, base, DAYS[:3])
    def stream():
        return common.table_stream(spark, base, "voice_users", 1)

    aggregates.hourly_online(spark, stream(), root)
    _voice_days(data_dir, base, DAYS[3:])
    _voice_days(data_dir, base, DAYS[:1])  # a late, repeated file of an old day
    _drop_last_commit(f"{root}/checkpoint")  # as if the last batch died before committing
    got = aggregates.hourly_online(spark, stream(), root)
    vu = spark.read.parquet(os.path.join(base, "voice_users.parquet"))
    want = vu.groupBy(F.date_trunc("hour", "datetime").alias("hour_start"), "server_id").agg(
        F.countDistinct("user_id").alias("users"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_tick_health_and_size_latest_restart(spark, data_dir, tmp_path):
    base = str(tmp_path / "landing")
    src = os.path.join(data_dir, "odd")
    _land(src, base, "server_info", [_on_day("datetime", d) for d in DAYS[:4]])
    def stream():
        return common.table_stream(spark, base, "server_info", 1)

    aggregates.tick_health(spark, stream(), str(tmp_path / "health"))
    aggregates.server_size_latest(spark, stream(), str(tmp_path / "size"))
    _land(src, base, "server_info", [_on_day("datetime", d) for d in DAYS[4:]] + [_on_day("datetime", DAYS[0])])
    health = aggregates.tick_health(spark, stream(), str(tmp_path / "health"))
    size = aggregates.server_size_latest(spark, stream(), str(tmp_path / "size"))
    si = spark.read.parquet(os.path.join(base, "server_info.parquet"))
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("datetime") / 1800) * 1800)
    want_h = si.groupBy(slot.alias("slot_start")).agg(
        F.countDistinct("server_id").alias("servers"),
        F.count_if(F.col("member_count").isNull()).alias("null_sizes"), F.count("*").alias("rows"))
    assert_same_rows(rows_of_spark(health), rows_of_spark(want_h))
    want_s = (si.filter("member_count IS NOT NULL").groupBy("server_id")
              .agg(F.max(F.struct("datetime", "member_count")).alias("s"))
              .select("server_id", "s.member_count", "s.datetime"))
    assert_same_rows(rows_of_spark(size), rows_of_spark(want_s))


def test_channel_occupancy_and_game_players(spark, data_dir, tmp_path):
    base = str(tmp_path / "landing")
    src = os.path.join(data_dir, "sf0.01")
    _voice_days(data_dir, base, DAYS[:2])
    _land(src, base, "user_activity", [_on_day("datetime", d) for d in DAYS[:2]] * 2)
    occ = aggregates.channel_occupancy(spark, common.table_stream(spark, base, "voice_users", 1),
                                       str(tmp_path / "occ"))
    games = aggregates.game_players_hourly(spark, common.table_stream(spark, base, "user_activity", 1),
                                           str(tmp_path / "games"))
    vu = spark.read.parquet(os.path.join(base, "voice_users.parquet"))
    ua = spark.read.parquet(os.path.join(base, "user_activity.parquet"))
    want_o = vu.groupBy("datetime", "voice_id").agg(F.min("server_id").alias("server_id"),
                                                    F.countDistinct("user_id").alias("users"))
    want_g = game_rows(ua).groupBy(F.date_trunc("hour", "datetime").alias("hour_start"), "game").agg(
        F.countDistinct("user_id").alias("players"))
    assert_same_rows(rows_of_spark(occ), rows_of_spark(want_o))
    assert_same_rows(rows_of_spark(games), rows_of_spark(want_g))


def test_presence_stream_keeps_each_sample_once(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    base, root = str(tmp_path / "landing"), str(tmp_path / "presence")
    hours = [lambda t, h=h: pc.equal(pc.hour(t["captured_at"]), h) for h in range(24)]
    _land(src, base, "server_snapshots", hours[1:12])
    _land(src, base, "channel_responses", hours[:2] + hours[3:12])
    def snaps():
        return common.table_stream(spark, base, "server_snapshots", 4)

    def resp():
        return common.table_stream(spark, base, "channel_responses", 4)

    ingest.presence_stream_ingest(spark, snaps(), resp(), root)
    # Snapshots of the first hour and channel lists of the third land half a day late; one hour repeats.
    _land(src, base, "server_snapshots", hours[12:] + hours[:1] + hours[3:4])
    _land(src, base, "channel_responses", hours[12:] + hours[2:3])
    got = ingest.presence_stream_ingest(spark, snaps(), resp(), root)
    want = snapshots.snapshot_ingest(read_table(spark, src, "server_snapshots"),
                                     read_table(spark, src, "channel_responses")).distinct()
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
