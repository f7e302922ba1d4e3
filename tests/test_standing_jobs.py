"""Jobs that keep standing tables: reruns, new files, interrupted runs, text dumps and large files."""

import datetime as dt
import os

import pytest

from guildlens import jobs
from guildlens.operators import report
from guildlens.sources import daily_run, export
from guildlens.tables import CHANNEL_RESPONSES, ROSTER_LINES, USER_GUILD, Tables

from .helpers import rows_of_spark

HEADER = "\t".join(f"h{i}" for i in range(11))


def roster(spark, files):
    return spark.createDataFrame([(p, i, line) for p, body in files.items() for i, line in enumerate([HEADER, *body])], ROSTER_LINES)


def member(user):
    return "\t".join([str(user), f"made-up-{user}", *[""] * 9])


def test_daily_run_loads_each_file_once_and_replaces_the_report(spark, data_dir, tmp_path):
    base, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "daily")
    first = rows_of_spark(jobs.daily_roster_run(spark, base, root))
    t = Tables(spark, base)
    loaded = daily_run.standing_rosters(spark, root)
    size = loaded.count()
    assert first and size > t.user_guild.count()
    assert t.user_guild.exceptAll(loaded.select(USER_GUILD.names)).isEmpty()
    assert rows_of_spark(jobs.daily_roster_run(spark, base, root)) == first
    assert daily_run.standing_rosters(spark, root).count() == size
    back = export.read_export(spark, f"{root}/report", list(report.REPORT_COLUMNS))
    assert [r.user_id for r in back.orderBy("row_no").collect()] == [str(r[13]) for r in first]
    assert spark.read.parquet(f"{root}/runs/load-00000001/rejected_files").filter("reason IS NOT NULL").count() > 0


@pytest.mark.parametrize("tail", [" junk ]", "[]", ",[]", "] [", '} {"b": []', ', "b": 1', "]", "}"])
def test_channel_list_followed_by_anything_is_malformed(spark, tail):
    from guildlens.sources import snapshots

    body = '[{"id": "5", "type": 2, "name": "Lobby"}]'
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1), "1", 1, 200, b) for b in (body, f" {body}\n", body + tail)], CHANNEL_RESPONSES)
    assert snapshots.voice_channel_list(rows).count() == 2


def test_merged_samples_stay_in_the_standing_table(spark, data_dir, tmp_path):
    base, path = os.path.join(data_dir, "sf0.001"), str(tmp_path / "voice")
    stored = Tables(spark, base).voice_users
    merged = jobs.voice_backfill_merge(spark, base, path)
    size = merged.count()
    assert size > stored.count() and stored.exceptAll(merged).isEmpty()
    assert jobs.voice_backfill_merge(spark, base, path).count() == size


def test_run_totals_count_earlier_landings(spark, tmp_path):
    from guildlens.sources.collector_runs import collector_runs

    from .test_snapshots import SERVER_SNAPSHOTS, T0, _snap

    stored = {"voice_users": spark.range(0), "server_info": spark.range(5), "user_activity": spark.range(0)}
    lists = spark.createDataFrame([], CHANNEL_RESPONSES)
    totals = []
    for k in range(2):
        snaps = spark.createDataFrame([_snap(i, "alpha", at=T0 + dt.timedelta(minutes=30 * k)) for i in (1, 2)], SERVER_SNAPSHOTS)
        totals += [r.size_total for r in collector_runs(snaps, lists, stored, str(tmp_path)).collect()]
    assert totals == [7, 9]


def test_a_session_goes_on_when_an_ended_stream_is_resumed(spark, tmp_path):
    from guildlens.streaming import common
    from guildlens.streaming.sessions import session_stream
    from guildlens.tables import VOICE_USERS

    for k, minutes in enumerate([(0, 30), (60,)]):
        rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m), 1, 1, "v", 1) for m in minutes]
        spark.createDataFrame(rows, VOICE_USERS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/voice_users.parquet")
        got = session_stream(spark, common.table_stream(spark, str(tmp_path), "voice_users"), f"{tmp_path}/state").collect()
        assert [r.samples for r in got] == [2 + k]
