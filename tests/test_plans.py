"""Plan checks: built-in functions only, filters and columns pushed to the scans."""

import os
import re

import pytest

from guildlens import jobs

BATCH_JOBS = [
    "overlap_report", "pair_voice_summary", "daily_voice_users", "weekly_voice", "activity_heatmap",
    "channel_load", "server_detail", "compare_servers_hourly", "category_active_users",
    "voice_sessions", "copresence_pairs", "top_games", "member_churn", "server_growth",
    "roster_line_fields", "roster_file_gate", "snapshot_members", "playing_games",
    "voice_channel_list", "server_overlap_matrix", "retention_cohorts", "inactive_members",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_server_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.server_detail(spark, sf001))
    assert "PushedFilters: [IsNotNull(server_id), EqualTo(server_id," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.first_voice_date(spark, sf001))
    assert "ReadSchema: struct<datetime:timestamp,server_id:bigint>" in plan


def test_report_has_no_voice_self_join(spark, sf001):
    plan = _plan(jobs.overlap_report(spark, sf001))
    # voice rows are aggregated per pair; they never meet other voice rows
    assert plan.count("voice_name") > 0
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_data_dir_layout(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.01"))


def test_date_bounds_prune_partitions(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from guildlens.operators import voice
    from guildlens.tables import read_table

    src = read_table(spark, sf001, "voice_users")
    folder = tmp_path / "t"
    (src.withColumn("snapshot_date", F.to_date("datetime"))
     .write.partitionBy("snapshot_date").parquet(str(folder / "voice_users.parquet")))
    stored = read_table(spark, str(folder), "voice_users")
    assert "snapshot_date" in stored.columns
    df = voice.cross_server_voice_users(stored, "2026-11-05", "2026-11-11")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    want = voice.cross_server_voice_users(src, "2026-11-05", "2026-11-11")
    assert sorted(df.collect()) == sorted(want.collect())


def test_report_cohorts_read_one_roster_date(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from guildlens.operators import report
    from guildlens.tables import read_table

    rosters, servers = (read_table(spark, sf001, t) for t in ("user_guild", "server_full_info"))
    rosters.withColumn("snapshot_date", F.to_date("datetime")).write.partitionBy("snapshot_date").parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    home = rosters.groupBy("server_id").count().orderBy(F.desc("count"), "server_id").first()["server_id"]
    for cohort in (report.home_cohort, report.peer_cohort):
        got = cohort(stored, servers, home, -1)
        assert "PartitionFilters: [isnotnull(snapshot_date" in _plan(got)
        assert sorted(map(str, got.collect())) == sorted(map(str, cohort(rosters, servers, home, -1).collect()))


def test_cluster_settings_scale_with_input():
    from guildlens.session import cluster_settings

    small, big = cluster_settings(10 << 30), cluster_settings(100 * 10**12)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "372529"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.session.timeZone"] == "UTC"


@pytest.fixture
def no_small_tables(spark):
    """No table counts as small enough to be sent to all tasks, unless a plan asks for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _semi_joins(df):
    return [line for line in _plan(df).splitlines() if "LeftSemi" in line]


def test_report_finds_home_members_history_without_shuffling_it(spark, no_small_tables):
    from guildlens.operators import report
    from guildlens.tables import SERVER_FULL_INFO, USER_GUILD, VOICE_USERS

    rosters, voice, servers = (spark.createDataFrame([], s) for s in (USER_GUILD, VOICE_USERS, SERVER_FULL_INFO))
    joins = _semi_joins(report.overlap_report(rosters, voice, servers, 1, 2, "2024-01-02"))
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_games_in_voice_shuffles_samples_once(spark, no_small_tables):
    from guildlens.operators import games
    from guildlens.tables import USER_ACTIVITY, VOICE_USERS

    voice, activity = (spark.createDataFrame([], s) for s in (VOICE_USERS, USER_ACTIVITY))
    by_sample = re.findall(r"hashpartitioning\(datetime#\d+, user_id#\d+L?, (\w+)", _plan(games.games_in_voice(voice, activity)))
    assert by_sample and not {"server_id", "voice_id", "game"} & set(by_sample)
