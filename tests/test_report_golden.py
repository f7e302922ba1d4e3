"""The overlap report on a small hand-built community (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import Row

from guildlens.operators import report
from guildlens.tables import SERVER_FULL_INFO, USER_GUILD, VOICE_USERS

T = dt.datetime
HOME, EXCLUDED, AS_OF = 100, 999, dt.date(2024, 3, 10)


def _dim_rows():
    rows = [
        (100, 2, "Home", "ru", "Blue", "H"),
        (200, 1, "OldAlpha", "ru", "Blue", "A0"),
        (200, 2, "Alpha", "ru", "Red", "A"),
        (300, 2, "Beta", "en-US", "Blue", "B"),
        (400, 2, "Gamma", "ru", None, "G"),
        (500, 1, "Delta", "ru", "Red", "D"),
    ]
    return [(T(2024, 1, 1), sid, name, lang, None, None, None, season, faction, clan)
            for sid, season, name, lang, faction, clan in rows]


def _guild_rows(peer_day=T(2024, 3, 10, 3)):
    members = {
        1: ([100, 200], "One"), 2: ([100, 200], None), 3: ([100, 200], "Three"),
        4: ([100, 300], "Four"), 5: ([100, 300], "Five"), 6: ([100, 200], "Six"),
        7: ([100, 400, 500], "Seven"), 8: ([100], "Eight"), 999: ([100, 200], "Bot"),
    }
    rows = []
    for uid, (servers, display) in members.items():
        for sid in servers:
            home = sid == HOME
            roles = "Member" if home else "Scout"
            if uid == 6 and home:
                roles = ""
            stamp = T(2024, 3, 10, 3) if home else peer_day
            joined = T(2023, 1, 1) if home else T(2023, 6, 1)
            rows.append((stamp, uid, sid, f"u{uid}", display, f"a{uid}", roles,
                         None, joined, None, None))
    rows.append((T(2024, 3, 9, 3), 1, 100, "old", "Uno", "a0", "Member",
                 None, T(2023, 1, 1), None, None))
    return rows


def _voice_rows():
    v = [
        (1, 200, T(2024, 3, 5, 12), "Raid"), (1, 200, T(2024, 3, 9, 18), "Raid"),
        (1, 200, T(2024, 3, 9, 18, 30), "Raid"), (1, 200, T(2024, 3, 9, 19), "Lobby"),
        (2, 100, T(2024, 3, 9, 10), "Hall"),
        (3, 200, T(2024, 3, 1, 12), "Raid"),
        (4, 300, T(2024, 3, 3, 0), "Ops"), (4, 300, T(2024, 3, 10, 0), "Ops"),
        (4, 300, T(2024, 3, 10, 0, 30), "Late"),
        (5, 300, T(2024, 3, 10, 0, 30), "Late"),
    ]
    return [(ts, uid, sid, name, sid * 10 + len(name)) for uid, sid, ts, name in v]


def _report(spark, guild=None, dim=None, voice=None):
    ug = spark.createDataFrame(guild or _guild_rows(), USER_GUILD)
    sfi = spark.createDataFrame(dim or _dim_rows(), SERVER_FULL_INFO)
    vu = spark.createDataFrame(voice or _voice_rows(), VOICE_USERS)
    return report.overlap_report(ug, vu, sfi, HOME, EXCLUDED, AS_OF)


EXPECTED = [
    Row(user_name="u1\nOne, Uno", datetime_s2_role=dt.date(2024, 3, 10), server1_roles="Member",
        server2_roles="Scout", server2_name="Alpha", server1_joined_at=dt.date(2023, 1, 1),
        server2_joined_at=dt.date(2023, 6, 1),
        voice_yesterday_hour_utc="2024-03-09 18:00:00: Raid\n2024-03-09 19:00:00: Lobby",
        voice_last_7_days_utc="2024-03-05: Raid\n2024-03-09: Lobby\n2024-03-09: Raid",
        faction="Red", min_date_info_server2_at=dt.date(2024, 3, 1), clan_name="A",
        server_language="ru", user_id=1, server2_server_id=200,
        last_voice=dt.date(2024, 3, 9), count_common_server=2, avatar="a1"),
    Row(user_name="u2\n ", datetime_s2_role=dt.date(2024, 3, 10), server1_roles="Member",
        server2_roles="Scout", server2_name="Alpha", server1_joined_at=dt.date(2023, 1, 1),
        server2_joined_at=dt.date(2023, 6, 1), voice_yesterday_hour_utc=None,
        voice_last_7_days_utc=None, faction="Red", min_date_info_server2_at=dt.date(2024, 3, 1),
        clan_name="A", server_language="ru", user_id=2, server2_server_id=200,
        last_voice=None, count_common_server=2, avatar="a2"),
    Row(user_name="u4\nFour", datetime_s2_role=dt.date(2024, 3, 10), server1_roles="Member",
        server2_roles="Scout", server2_name="Beta", server1_joined_at=dt.date(2023, 1, 1),
        server2_joined_at=dt.date(2023, 6, 1), voice_yesterday_hour_utc=None,
        voice_last_7_days_utc="2024-03-03: Ops\n2024-03-10: Ops", faction="Blue",
        min_date_info_server2_at=dt.date(2024, 3, 3), clan_name="B", server_language="en-US",
        user_id=4, server2_server_id=300, last_voice=dt.date(2024, 3, 10),
        count_common_server=1, avatar="a4"),
]


def test_golden_report(spark):
    got = _report(spark).collect()
    assert got == EXPECTED
    assert list(_report(spark).columns) == list(report.REPORT_COLUMNS)


def test_report_empty_when_home_lags(spark):
    guild = _guild_rows()
    guild.append((T(2024, 3, 11, 3), 4, 300, "u4", "Four", "a4", "Scout",
                  None, T(2023, 6, 1), None, None))
    assert _report(spark, guild=guild).count() == 0


def test_shared_name_counts(spark):
    dim = [r if r[1] != 300 else r[:2] + ("Alpha",) + r[3:] for r in _dim_rows()]
    got = _report(spark, dim=dim).collect()
    assert [r.count_common_server for r in got] == [3, 3, 3]


def test_duplicated_input_changes_nothing(spark):
    got = _report(spark, guild=_guild_rows() * 2, dim=_dim_rows() * 2,
                  voice=_voice_rows() * 2).collect()
    assert got == EXPECTED


def test_blank_peer_roles_hide_history(spark):
    guild = [r if not (r[1] == 3 and r[2] == 200) else r[:6] + (" ",) + r[7:]
             for r in _guild_rows()]
    got = {r.user_id: r for r in _report(spark, guild=guild).collect()}
    assert 3 in got
    assert got[3].voice_last_7_days_utc is None and got[3].last_voice is None


@pytest.mark.parametrize("n", [1, 5])
def test_preview_is_prefix(spark, n):
    ug = spark.createDataFrame(_guild_rows(), USER_GUILD)
    sfi = spark.createDataFrame(_dim_rows(), SERVER_FULL_INFO)
    vu = spark.createDataFrame(_voice_rows(), VOICE_USERS)
    got = report.report_preview(ug, vu, sfi, HOME, EXCLUDED, AS_OF, n=n).collect()
    assert [r.user_id for r in got] == [r.user_id for r in EXPECTED][:n]
