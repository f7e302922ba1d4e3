"""Queries over large tables: each sample is read, moved and held no more often than needed."""

import datetime as dt

from pyspark.sql import functions as F

from guildlens.operators import models, voice
from guildlens.sources import voice_totals
from guildlens.streaming import aggregates
from guildlens.tables import USER_ACTIVITY, USER_GUILD, VOICE_USERS

NOON = dt.datetime(2024, 1, 1, 12)


def _voice(spark):
    return spark.createDataFrame([(NOON, 1, 1, "c", 5), (NOON, 1, 1, "c", 5), (NOON, 2, 1, "c", 5),
                                  (NOON + dt.timedelta(minutes=30), 1, 1, "c", 5),
                                  (NOON + dt.timedelta(minutes=30), 3, 1, "c", 5)], VOICE_USERS)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_voice_totals_move_samples_once_by_user(spark):
    out = voice_totals.voice_totals(_voice(spark), _voice(spark).limit(0))
    assert "RepartitionByExpression [user_id" in _plan(out)
    hour = out.filter((F.col("period") == "hour") & F.col("server_id").isNull()).collect()
    assert [(r.users_after, r.samples_after) for r in hour] == [(3, 4)]


def test_heatmap_does_not_multiply_samples(spark):
    out = voice.activity_heatmap(_voice(spark))
    assert "Expand" not in _plan(out)
    assert [tuple(r) for r in out.collect()] == [(1, 12, 3, 4, 1)]


def test_channel_occupancy_counts_samples_once(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "incremental_job", lambda _, rows, root, partial, combine: combine(partial(rows)))
    out = aggregates.channel_occupancy(spark, _voice(spark), "")
    assert _plan(out).count("Aggregate") == 1
    assert sorted(r.users for r in out.collect()) == [2, 2]


def test_churn_days_are_counted_by_user(spark):
    rosters = spark.createDataFrame([(NOON + dt.timedelta(days=1), 1, 1, "n", None, None, "r", None, None, None, None)], USER_GUILD)
    out = models.churn_examples(rosters, _voice(spark), spark.createDataFrame([], USER_ACTIVITY))
    assert "RepartitionByExpression [user_id" in _plan(out)
    assert [(r.user_id, r.voice_ticks_7d, r.voice_days_7d) for r in out.collect()] == [(1, 2.0, 1.0)]
