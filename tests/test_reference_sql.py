"""Every job with reference SQL returns the same rows as DuckDB (sf0.01 and odd rows)."""

import os

import pytest

from guildlens import jobs

from .helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

REFERENCE = jobs.reference_sql()
ORDERED = {"overlap_report"}


_CONS = {}


def _con(base):
    if base not in _CONS:
        _CONS[base] = duck(base)
    return _CONS[base]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference(spark, data_dir, name, sf):
    base = os.path.join(data_dir, sf)
    con = _con(base)
    df = getattr(jobs, name)(spark, base)
    got = rows_of_spark(df)
    want = rows_of_duck(con, REFERENCE[name])
    assert len(df.columns) == len(con.execute(REFERENCE[name]).description)
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_first_voice_after_mid_day_join(spark):
    import datetime as dt

    from guildlens.operators import members
    from guildlens.tables import USER_GUILD, VOICE_USERS

    # made-up memberships: one joins at midnight, one mid-day between samples
    d = dt.datetime
    ug = spark.createDataFrame([
        (d(2024, 1, 5, 3), 1, 9, "a", None, None, "r", None, d(2024, 1, 2), None, None),
        (d(2024, 1, 5, 3), 2, 9, "b", None, None, "r", None, d(2024, 1, 2, 13, 15), None, None),
        (d(2024, 1, 5, 3), 3, 9, "c", None, None, "r", None, d(2024, 1, 4, 12), None, None),
    ], USER_GUILD)
    vu = spark.createDataFrame([
        (d(2024, 1, 1, 10), 1, 9, "v", 1), (d(2024, 1, 2, 12), 1, 9, "v", 1),
        (d(2024, 1, 2, 12), 2, 9, "v", 1), (d(2024, 1, 2, 14), 2, 9, "v", 1),
        (d(2024, 1, 2, 20), 2, 9, "v", 1), (d(2024, 1, 3, 1), 3, 9, "v", 1),
    ], VOICE_USERS)
    got = {r.user_id: (r.first_voice_at, r.minutes_to_voice)
           for r in members.first_voice_after_join(ug, vu).collect()}
    assert got == {1: (d(2024, 1, 2, 12), 720), 2: (d(2024, 1, 2, 14), 45), 3: (None, None)}
