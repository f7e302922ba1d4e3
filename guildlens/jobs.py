"""Scheduled jobs: each reads the tables under one folder and runs an operator.

Every job has the signature ``job(spark, base) -> DataFrame`` where ``base``
is the folder holding ``<table>.parquet``. Parameters a user would pass are
derived with the rules in :mod:`guildlens.params`; jobs that write (ingest,
export, appends) write below the shared folder named by
``spark.checkpoint.dir``, each run into a fresh folder.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import params as P
from .functions import utc_date
from .operators import approx, forecast, games, graph, history, hosts, members, report, servers, sessions, voice
from .session import fresh_dir
from .sources import collector_runs as runs
from .sources import (
    daily_run, erasure, export, release, roster_files, seasons, sinks, snapshots, voice_gaps, voice_totals,
)
from .tables import Tables


def _report_args(t: Tables) -> P.ReportParams:
    return P.report_params(t.voice_users, t.user_guild)


# --- the overlap report and its parts --------------------------------------

def overlap_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    p = _report_args(t)
    return report.overlap_report(t.user_guild, t.voice_users, t.server_full_info,
                                 p.home_id, p.excluded_id, p.as_of)


def report_preview(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    p = _report_args(t)
    return report.report_preview(t.user_guild, t.voice_users, t.server_full_info,
                                 p.home_id, p.excluded_id, p.as_of)


def report_changes(spark: SparkSession, base: str, from_date: _dt.date | None = None,
                   to_date: _dt.date | None = None) -> DataFrame:
    """What changed in the report between two days, by default the home server's last two roster dates."""
    t = Tables(spark, base)
    p = _report_args(t)
    if not (from_date and to_date):
        days = P.last_roster_dates(t.user_guild, p.home_id)
        from_date, to_date = days if len(days) == 2 else (p.as_of, p.as_of)
    return report.report_changes(t.user_guild, t.voice_users, t.server_full_info, p.home_id, p.excluded_id, from_date, to_date)


def overlap_report_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the ordered report to a fresh folder and return it as read back."""
    t = Tables(spark, base)
    p = _report_args(t)
    rows = report._report_rows(t.user_guild, t.voice_users, t.server_full_info,
                               p.home_id, p.excluded_id, p.as_of)
    path = fresh_dir(spark, "overlap-report-export")
    run_ts = _dt.datetime.now(_dt.timezone.utc).replace(second=0, microsecond=0)
    export.write_export(rows, report.report_order(), path, run_ts.isoformat())
    return export.read_export(spark, path, list(report.REPORT_COLUMNS))


def home_cohort(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    p = _report_args(t)
    return report.home_cohort(t.user_guild, t.server_full_info, p.home_id, p.excluded_id)


def peer_cohort(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    p = _report_args(t)
    return report.peer_cohort(t.user_guild, t.server_full_info, p.home_id, p.excluded_id)


def membership_overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    p = _report_args(t)
    return report.membership_overlap_pairs(t.user_guild, t.server_full_info,
                                           p.home_id, p.excluded_id)


def current_season_servers(spark: SparkSession, base: str) -> DataFrame:
    return report.current_season_servers(Tables(spark, base).server_full_info)


def display_name_history(spark: SparkSession, base: str) -> DataFrame:
    return report.display_name_history(Tables(spark, base).user_guild)


def first_voice_date(spark: SparkSession, base: str) -> DataFrame:
    return report.first_voice_date(Tables(spark, base).voice_users)


def latest_user_profile(spark: SparkSession, base: str) -> DataFrame:
    return report.latest_user_profile(Tables(spark, base).user_guild)


def pair_voice_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    as_of = P.latest_roster_date(t.user_guild)
    return report.pair_voice_summary(t.voice_users, as_of, as_of - _dt.timedelta(days=1))


# --- voice dashboards --------------------------------------------------------

def daily_voice_users(spark: SparkSession, base: str) -> DataFrame:
    return voice.daily_voice_users(Tables(spark, base).voice_users)


def weekly_voice(spark: SparkSession, base: str) -> DataFrame:
    return voice.weekly_voice(Tables(spark, base).voice_users)


def activity_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return voice.activity_heatmap(Tables(spark, base).voice_users)


def channel_load(spark: SparkSession, base: str) -> DataFrame:
    return voice.channel_load(Tables(spark, base).voice_users)


def server_detail(spark: SparkSession, base: str) -> DataFrame:
    vu = Tables(spark, base).voice_users
    return voice.server_detail(vu, P.busiest_servers(vu, 1)[0])


def compare_servers_hourly(spark: SparkSession, base: str) -> DataFrame:
    vu = Tables(spark, base).voice_users
    a, b = (P.busiest_servers(vu, 2) * 2)[:2]
    start, end = P.last_voice_hours(vu)
    return voice.compare_servers_hourly(vu, a, b, start, end)


def category_active_users(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    _, end = P.last_voice_hours(t.voice_users)
    return voice.category_active_users(t.voice_users, t.server_full_info, end)


def channel_name_history(spark: SparkSession, base: str) -> DataFrame:
    return voice.channel_name_history(Tables(spark, base).voice_users)


def cross_server_voice_users(spark: SparkSession, base: str) -> DataFrame:
    vu = Tables(spark, base).voice_users
    lo, hi = P.last_voice_week(vu)
    return voice.cross_server_voice_users(vu, lo, hi)


def server_peak_hours(spark: SparkSession, base: str) -> DataFrame:
    return voice.server_peak_hours(Tables(spark, base).voice_users)


def voice_user_migration(spark: SparkSession, base: str) -> DataFrame:
    return voice.voice_user_migration(Tables(spark, base).voice_users)


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return voice.retention_cohorts(Tables(spark, base).voice_users)


def voice_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.voice_sessions(Tables(spark, base).voice_users)


def session_backfill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sessions.session_backfill(t.voice_users, t.late_voice_samples)


def voice_hosts(spark: SparkSession, base: str) -> DataFrame:
    return hosts.voice_hosts(Tables(spark, base).voice_users)


def dashboard_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bring the standing voice totals below ``root`` up to date with the late samples; return those that changed."""
    t = Tables(spark, base)
    return voice_totals.refresh(t.voice_users, t.late_voice_samples, root or fresh_dir(spark, "voice-totals"))


def voice_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The week after the last sampled hour."""
    vu = Tables(spark, base).voice_users
    return forecast.voice_forecast(vu, P.hour_after_last_sample(vu))


def approx_session_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sessions.approx_session_length_quantiles(Tables(spark, base).voice_users)


def approx_daily_voice_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_voice_users(Tables(spark, base).voice_users)


def copresence_pairs(spark: SparkSession, base: str) -> DataFrame:
    return graph.copresence_pairs(Tables(spark, base).voice_users)


def copresence_groups(spark: SparkSession, base: str) -> DataFrame:
    return graph.copresence_groups(Tables(spark, base).voice_users)


# --- games -------------------------------------------------------------------

def top_games(spark: SparkSession, base: str) -> DataFrame:
    return games.top_games(Tables(spark, base).user_activity)


def daily_game_players(spark: SparkSession, base: str) -> DataFrame:
    return games.daily_game_players(Tables(spark, base).user_activity)


def games_in_voice(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return games.games_in_voice(t.voice_users, t.user_activity)


def approx_top_games(spark: SparkSession, base: str) -> DataFrame:
    return games.approx_top_games(Tables(spark, base).user_activity)


# --- rosters and members -----------------------------------------------------

def roster_member_count(spark: SparkSession, base: str) -> DataFrame:
    return members.roster_member_count(Tables(spark, base).user_guild)


def booster_summary(spark: SparkSession, base: str) -> DataFrame:
    return members.booster_summary(Tables(spark, base).user_guild)


def new_account_joins(spark: SparkSession, base: str) -> DataFrame:
    return members.new_account_joins(Tables(spark, base).user_guild)


def membership_history(spark: SparkSession, base: str) -> DataFrame:
    return history.membership_history(Tables(spark, base).user_guild)


def member_churn(spark: SparkSession, base: str) -> DataFrame:
    return members.member_churn(Tables(spark, base).user_guild)


def role_changes(spark: SparkSession, base: str) -> DataFrame:
    return members.role_changes(Tables(spark, base).user_guild)


SEARCH_TEXT = "an"


def member_search(spark: SparkSession, base: str) -> DataFrame:
    ug = Tables(spark, base).user_guild
    hi = P.latest_roster_date(ug)
    return members.member_search(ug, None, hi - _dt.timedelta(days=6), hi, SEARCH_TEXT)


def inactive_members(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    as_of = P.last_voice_time(t.voice_users).date() + _dt.timedelta(days=1)
    return members.inactive_members(t.user_guild, t.voice_users, as_of)


def first_voice_after_join(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return members.first_voice_after_join(t.user_guild, t.voice_users)


def user_detail(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return members.user_detail(t.user_guild, t.voice_users, P.most_active_voice_user(t.voice_users))


def member_migration_flows(spark: SparkSession, base: str) -> DataFrame:
    ug = Tables(spark, base).user_guild
    return members.member_migration_flows(ug, P.first_roster_date(ug), P.latest_roster_date(ug))


def server_overlap_matrix(spark: SparkSession, base: str) -> DataFrame:
    ug = Tables(spark, base).user_guild
    return graph.server_overlap_matrix(ug, P.latest_roster_date(ug))


def server_communities(spark: SparkSession, base: str) -> DataFrame:
    ug = Tables(spark, base).user_guild
    return graph.server_communities(ug, P.latest_roster_date(ug))


def approx_server_similarity(spark: SparkSession, base: str) -> DataFrame:
    ug = Tables(spark, base).user_guild
    return graph.approx_server_similarity(ug, P.latest_roster_date(ug))


# --- servers -----------------------------------------------------------------

def server_growth(spark: SparkSession, base: str) -> DataFrame:
    return servers.server_growth(Tables(spark, base).server_info)


def roster_vs_size_gap(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return servers.roster_vs_size_gap(t.user_guild, t.server_info)


def coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return servers.coverage_summary(t.server_info, t.voice_users, t.user_guild)


def server_overview(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    as_of = P.last_voice_time(t.voice_users).date() + _dt.timedelta(days=1)
    return servers.server_overview(t.server_info, t.voice_users, t.server_full_info, as_of)


def missed_ticks(spark: SparkSession, base: str) -> DataFrame:
    return servers.missed_ticks(Tables(spark, base).server_info)


def duplicate_sample_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return servers.duplicate_sample_audit(t.voice_users, t.server_info, t.user_activity)


def forget_users(spark: SparkSession, base: str, users: tuple[int, ...] = (), root: str | None = None) -> DataFrame:
    """Write all tables without ``users`` below ``root``; without a request, the most active voice user and a server owner."""
    t = Tables(spark, base)
    if not users:
        home = P.busiest_servers(t.voice_users, 1)[0]
        owner = t.server_full_info.filter(F.col("server_id") == home).agg(F.max("owner_id")).first()[0]
        users = tuple(u for u in (P.most_active_voice_user(t.voice_users), owner) if u is not None)
    return erasure.forget_users({name: getattr(t, name) for name in erasure.TABLES}, users,
                                root or fresh_dir(spark, "without-users"))


def research_release(spark: SparkSession, base: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Write the history with pseudonyms below ``root``; without a secret of the caller, one that nobody keeps."""
    t = Tables(spark, base)
    return release.research_release({name: getattr(t, name) for name in release.USERS_IN}, secret or secrets.token_hex(32),
                                    root or fresh_dir(spark, "research-release"))


# --- landed roster files -----------------------------------------------------

def roster_line_fields(spark: SparkSession, base: str) -> DataFrame:
    return roster_files.roster_line_fields(Tables(spark, base).roster_lines)


def role_cleaning(spark: SparkSession, base: str) -> DataFrame:
    return roster_files.role_cleaning(Tables(spark, base).roster_lines)


def roster_file_gate(spark: SparkSession, base: str) -> DataFrame:
    return roster_files.roster_file_gate(Tables(spark, base).roster_lines)


def roster_bot_rows(spark: SparkSession, base: str) -> DataFrame:
    return roster_files.roster_bot_rows(Tables(spark, base).roster_lines)


def ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    return roster_files.ingest_audit(Tables(spark, base).roster_lines)


def roster_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the landed rosters into a fresh folder (table, rejects, audit); read back."""
    lines = Tables(spark, base).roster_lines
    run_ts = _dt.datetime.now(_dt.timezone.utc).replace(second=0, microsecond=0)
    return roster_files.load_rosters(lines, run_ts.isoformat(), fresh_dir(spark, "roster-load"))


def daily_roster_run(spark: SparkSession, base: str, root: str | None = None,
                     run_ts: _dt.datetime | None = None) -> DataFrame:
    """Load new roster files and publish the report below ``root``, by default as of the day after the last roster.

    Schedule it with a fixed ``root``: the standing roster table and the last
    report stay there, and files loaded once are not loaded again.
    """
    t = Tables(spark, base)
    p = _report_args(t)
    run_ts = run_ts or _dt.datetime.combine(p.as_of + _dt.timedelta(days=1), _dt.time(3))
    return daily_run.daily_roster_run(t.roster_lines, t.user_guild, t.voice_users, t.server_full_info,
                                      root or fresh_dir(spark, "daily-run"), p.home_id, p.excluded_id, run_ts)


# --- landed snapshots --------------------------------------------------------

def voice_channel_list(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.voice_channel_list(Tables(spark, base).channel_responses)


def snapshot_members(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.snapshot_members(Tables(spark, base).server_snapshots)


def playing_games(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.playing_games(Tables(spark, base).server_snapshots)


def server_sizes_from_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.server_sizes_from_snapshots(Tables(spark, base).server_snapshots)


def server_profile_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the profiles to a fresh date-partitioned table and read it back."""
    rows = snapshots.server_profile_ingest(Tables(spark, base).server_snapshots)
    path = fresh_dir(spark, "server-profile")
    sinks.append_by_date(rows, path)
    return spark.read.parquet(path).drop("snapshot_date")


def collector_overlap(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.collector_overlap(Tables(spark, base).server_snapshots)


def snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Append the three fact tables of the landed day; return the voice rows written."""
    t = Tables(spark, base)
    root = fresh_dir(spark, "snapshot-ingest")
    voice_rows = snapshots.snapshot_ingest(t.server_snapshots, t.channel_responses)
    sinks.append_batches(voice_rows, f"{root}/voice_users")
    sinks.append_batches(snapshots.server_sizes_from_snapshots(t.server_snapshots), f"{root}/server_info")
    sinks.append_batches(snapshots.playing_games(t.server_snapshots), f"{root}/user_activity")
    return sinks.read_batches(spark, f"{root}/voice_users", voice_rows.schema).drop("snapshot_date")


def collector_runs(spark: SparkSession, base: str, tracked: dict[str, str] | None = None,
                   root: str | None = None) -> DataFrame:
    """Append every collector's landed runs to the fact tables below ``root``; return the log of runs."""
    t = Tables(spark, base)
    stored = {"voice_users": t.voice_users, "server_info": t.server_info, "user_activity": t.user_activity}
    return runs.collector_runs(t.server_snapshots, t.channel_responses, stored,
                               root or fresh_dir(spark, "collector-runs"), tracked)


def voice_backfill_merge(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the landed samples into the standing voice table at ``path``, begun with the stored one."""
    t = Tables(spark, base)
    path = path or fresh_dir(spark, "voice-merge")
    sinks.start_table(t.voice_users, path)
    sinks.merge_into_date_partitions(spark, path, snapshots.snapshot_ingest(t.server_snapshots, t.channel_responses))
    return sinks.read_batches(spark, path, t.voice_users.schema).select(t.voice_users.columns)


def retry_safe_append(spark: SparkSession, base: str) -> DataFrame:
    """Append every tick, then retry the ticks of the last stored day."""
    vu = Tables(spark, base).voice_users
    last_day = vu.agg(F.max(utc_date("datetime"))).scalar()
    retry = vu.filter(utc_date("datetime") == last_day)
    return sinks.retry_safe_append(vu, fresh_dir(spark, "voice-users"), retry)


def voice_gap_recovery(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Add presence lost with failed channel lists to the standing voice table at ``path``; return what was added."""
    t = Tables(spark, base)
    return voice_gaps.recover(t.server_snapshots, t.channel_responses, t.voice_users, path or fresh_dir(spark, "voice-recovered"))


def season_rollover(spark: SparkSession, base: str, path: str | None = None, season: int | None = None,
                    run_ts: _dt.datetime | None = None) -> DataFrame:
    """Open a season in the standing server table at ``path``; by default the next one, as of the last snapshot."""
    t = Tables(spark, base)
    season = season or seasons.next_season(t.server_full_info)
    run_ts = run_ts or t.server_snapshots.agg(F.max("captured_at")).first()[0] or _dt.datetime.now(_dt.timezone.utc)
    return seasons.open_season(t.server_full_info, t.server_snapshots, path or fresh_dir(spark, "server-seasons"), season, run_ts)


# --- reference SQL (DuckDB, tables as views under their own names) ----------

def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, with the jobs' own defaults.

    Parameters that the jobs derive from the tables appear here as the same
    derivations written as subqueries.
    """
    busiest, second = P.BUSIEST_SERVER_SQL, P.SECOND_BUSIEST_SERVER_SQL
    roster_day, first_roster_day = P.LATEST_ROSTER_DATE_SQL, P.FIRST_ROSTER_DATE_SQL
    voice_day = P.LAST_VOICE_DATE_SQL
    week_start = f"({voice_day} - INTERVAL 6 DAY)"
    hours_start = f"CAST({week_start} AS TIMESTAMPTZ)"
    hours_end = f"CAST({voice_day} + INTERVAL 1 DAY AS TIMESTAMPTZ)"
    day_after_voice = f"CAST({voice_day} + INTERVAL 1 DAY AS DATE)"
    return {
        "current_season_servers": report.CURRENT_SEASON_SERVERS_SQL,
        "display_name_history": members.DISPLAY_NAME_HISTORY_SQL,
        "latest_user_profile": members.LATEST_USER_PROFILE_SQL,
        "first_voice_date": voice.FIRST_VOICE_DATE_SQL,
        "pair_voice_summary": report.pair_voice_summary_sql(
            roster_day, f"CAST({roster_day} - INTERVAL 1 DAY AS DATE)"),
        "daily_voice_users": voice.DAILY_VOICE_USERS_SQL,
        "weekly_voice": voice.WEEKLY_VOICE_SQL,
        "activity_heatmap": voice.ACTIVITY_HEATMAP_SQL,
        "channel_load": voice.CHANNEL_LOAD_SQL,
        "server_detail": voice.server_detail_sql(busiest),
        "compare_servers_hourly": voice.compare_servers_hourly_sql(busiest, second, hours_start, hours_end),
        "category_active_users": voice.category_active_users_sql(hours_end),
        "channel_name_history": voice.CHANNEL_NAME_HISTORY_SQL,
        "cross_server_voice_users": voice.cross_server_voice_users_sql(
            f"CAST({week_start} AS DATE)", voice_day),
        "retention_cohorts": voice.RETENTION_COHORTS_SQL,
        "server_peak_hours": voice.server_peak_hours_sql(),
        "voice_user_migration": voice.VOICE_USER_MIGRATION_SQL,
        "voice_sessions": sessions.voice_sessions_sql(),
        "session_backfill": sessions.session_backfill_sql(),
        "voice_gap_recovery": voice_gaps.VOICE_GAP_RECOVERY_SQL,
        "voice_hosts": hosts.voice_hosts_sql(),
        "dashboard_refresh": voice_totals.DASHBOARD_REFRESH_SQL,
        "season_rollover": seasons.SEASON_ROLLOVER_SQL,
        "games_in_voice": games.GAMES_IN_VOICE_SQL,
        "membership_history": history.MEMBERSHIP_HISTORY_SQL,
        "copresence_pairs": graph.copresence_pairs_sql(),
        "top_games": games.top_games_sql(),
        "daily_game_players": games.DAILY_GAME_PLAYERS_SQL,
        "roster_member_count": members.ROSTER_MEMBER_COUNT_SQL,
        "booster_summary": members.BOOSTER_SUMMARY_SQL,
        "new_account_joins": members.new_account_joins_sql(),
        "member_churn": members.MEMBER_CHURN_SQL,
        "role_changes": members.ROLE_CHANGES_SQL,
        "member_search": members.member_search_sql(
            f"CAST({roster_day} - INTERVAL 6 DAY AS DATE)", roster_day, f"'{SEARCH_TEXT}'"),
        "inactive_members": members.inactive_members_sql(day_after_voice),
        "first_voice_after_join": members.FIRST_VOICE_AFTER_JOIN_SQL,
        "user_detail": members.user_detail_sql(P.MOST_ACTIVE_VOICE_USER_SQL),
        "member_migration_flows": members.member_migration_flows_sql(first_roster_day, roster_day),
        "server_overlap_matrix": graph.server_overlap_matrix_sql(roster_day),
        "server_growth": servers.SERVER_GROWTH_SQL,
        "roster_vs_size_gap": servers.ROSTER_VS_SIZE_GAP_SQL,
        "coverage_summary": servers.COVERAGE_SUMMARY_SQL,
        "server_overview": servers.server_overview_sql(day_after_voice),
        "missed_ticks": servers.MISSED_TICKS_SQL,
        "duplicate_sample_audit": servers.DUPLICATE_SAMPLE_AUDIT_SQL,
        "server_sizes_from_snapshots": snapshots.SERVER_SIZES_FROM_SNAPSHOTS_SQL,
        "voice_channel_list": snapshots.VOICE_CHANNEL_LIST_SQL,
        "snapshot_ingest": snapshots.SNAPSHOT_INGEST_SQL,
        "playing_games": snapshots.PLAYING_GAMES_SQL,
    }


# --- streaming ---------------------------------------------------------------
# Each stream job processes everything available under ``base`` and stops
# (trigger availableNow); its checkpoint and tables live in a fresh folder
# below the shared root, so running the job again starts a new pipeline.

def stream_hourly_online(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    return A.hourly_online(spark, A.stream_of(spark, base, "voice_users"),
                           fresh_dir(spark, "stream-hourly-online"))


def stream_channel_occupancy(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    return A.channel_occupancy(spark, A.stream_of(spark, base, "voice_users"),
                               fresh_dir(spark, "stream-channel-occupancy"))


def stream_game_players_hourly(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    return A.game_players_hourly(spark, A.stream_of(spark, base, "user_activity"),
                                 fresh_dir(spark, "stream-game-players"))


def stream_tick_health(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    return A.tick_health(spark, A.stream_of(spark, base, "server_info"),
                         fresh_dir(spark, "stream-tick-health"))


def stream_server_size_latest(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    return A.server_size_latest(spark, A.stream_of(spark, base, "server_info"),
                                fresh_dir(spark, "stream-server-size"))


def stream_voice_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions emitted by the stream, with late samples repaired from the backfill."""
    from .streaming import aggregates as A
    from .streaming.sessions import repaired_sessions, session_stream
    root = fresh_dir(spark, "stream-voice-sessions")
    session_stream(spark, A.stream_of(spark, base, "voice_users"), root)
    return repaired_sessions(spark, root)


def stream_roster_ingest(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    from .streaming.ingest import roster_stream_ingest
    return roster_stream_ingest(spark, A.stream_of(spark, base, "roster_lines"),
                                fresh_dir(spark, "stream-roster-ingest"))


def stream_presence_ingest(spark: SparkSession, base: str) -> DataFrame:
    from .streaming import aggregates as A
    from .streaming.ingest import presence_stream_ingest
    return presence_stream_ingest(spark, A.stream_of(spark, base, "server_snapshots"),
                                  A.stream_of(spark, base, "channel_responses"),
                                  fresh_dir(spark, "stream-presence-ingest"))


# --- models ------------------------------------------------------------------

def game_taste_clusters(spark: SparkSession, base: str) -> DataFrame:
    from .operators import models
    return models.game_taste_clusters(Tables(spark, base).user_activity)


def churn_model(spark: SparkSession, base: str) -> DataFrame:
    from .operators import models
    t = Tables(spark, base)
    return models.churn_model(t.user_guild, t.voice_users, t.user_activity)


def faction_classifier(spark: SparkSession, base: str) -> DataFrame:
    from .operators import models
    t = Tables(spark, base)
    return models.faction_classifier(t.user_guild, t.server_full_info, P.latest_roster_date(t.user_guild),
                                     t.voice_users)


def server_recommendations(spark: SparkSession, base: str) -> DataFrame:
    from .operators import models
    t = Tables(spark, base)
    return models.server_recommendations(t.voice_users, t.user_guild)


# --- stored SQL --------------------------------------------------------------

def sql_over_tables(spark: SparkSession, base: str) -> DataFrame:
    """The stored overlap-report SQL with the scheduled job's parameters."""
    from .plans.sql_runner import sql_over_tables as run, stored_sql
    t = Tables(spark, base)
    p = _report_args(t)
    return run(spark, base, stored_sql("overlap_report"),
               {"home_id": p.home_id, "excluded_id": p.excluded_id, "as_of": p.as_of})
