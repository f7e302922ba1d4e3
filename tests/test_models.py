"""Models: held-out quality and well-formed outputs."""

import os

from pyspark.sql import functions as F

from guildlens.functions import utc_date
from guildlens.operators import models
from guildlens.tables import Tables


def _t(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def test_churn_beats_chance_on_held_out_days(spark, data_dir):
    t = _t(spark, data_dir)
    auc = models.churn_holdout_auc(t.user_guild, t.voice_users, t.user_activity)
    assert auc > 0.55


def test_churn_scores_every_current_member(spark, data_dir):
    t = _t(spark, data_dir)
    out = models.churn_model(t.user_guild, t.voice_users, t.user_activity)
    dated = t.user_guild.withColumn("day", utc_date("datetime"))
    latest = dated.groupBy("server_id").agg(F.max("day").alias("day"))
    current = dated.join(latest, ["server_id", "day"]).select("server_id", "user_id").distinct()
    assert out.count() == current.count()
    assert out.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_churn_labels_follow_next_roster(spark):
    import datetime as dt

    from guildlens.tables import USER_ACTIVITY, USER_GUILD, VOICE_USERS

    d1, d2 = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 2, 3)
    def row(ts, u):
        return (ts, u, 1, "n", None, None, "r", None, None, None, None)

    ug = spark.createDataFrame([row(d1, 1), row(d1, 2), row(d2, 1)], USER_GUILD)
    vu = spark.createDataFrame([(dt.datetime(2023, 12, 31, 12), 1, 1, "c", 5)], VOICE_USERS)
    ua = spark.createDataFrame([], USER_ACTIVITY)
    ex = {(r.day.day, r.user_id): r for r in models.churn_examples(ug, vu, ua).collect()}
    assert ex[(1, 1)].missing_next == 0.0 and ex[(1, 2)].missing_next == 1.0
    assert ex[(2, 1)].missing_next is None
    assert ex[(1, 1)].voice_ticks_7d == 1.0 and ex[(1, 2)].voice_ticks_7d == 0.0


def test_faction_classifier_recovers_training_labels(spark, data_dir):
    t = _t(spark, data_dir)
    day = t.user_guild.agg(F.max(utc_date("datetime"))).first()[0]
    out = models.faction_classifier(t.user_guild, t.server_full_info, day, t.voice_users)
    labelled = out.filter("labelled")
    right = labelled.filter(F.col("faction") == F.col("predicted_faction")).count()
    assert labelled.count() > 0 and right / labelled.count() >= 0.5
    assert out.filter(F.col("predicted_faction").isNull()).count() == 0


def test_game_clusters_cover_every_player(spark, data_dir):
    t = _t(spark, data_dir)
    out = models.game_taste_clusters(t.user_activity, k=4)
    players = t.user_activity.select("user_id").distinct().count()
    assert out.count() == players
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= set(range(4))


def test_recommendations_are_ranked_per_user(spark, data_dir):
    t = _t(spark, data_dir)
    out = models.server_recommendations(t.voice_users, t.user_guild, k=3)
    per_user = out.groupBy("user_id").agg(F.collect_list("rank").alias("r"), F.count("*").alias("n"))
    assert per_user.filter(F.col("n") > 3).count() == 0
    assert out.select("user_id").distinct().count() == t.voice_users.select("user_id").distinct().count()


def test_recommendations_beat_popularity_on_held_out_week(spark, data_dir):
    t = _t(spark, data_dir)
    model, popular = models.recommendation_hit_rate(t.voice_users, t.user_guild)
    assert model >= popular and model > 0.5


def test_faction_cross_validation_beats_majority(spark, data_dir):
    t = _t(spark, data_dir)
    day = t.user_guild.agg(F.max(utc_date("datetime"))).first()[0]
    acc, majority = models.faction_cv_accuracy(t.user_guild, t.server_full_info, day,
                                               voice_users=t.voice_users)
    assert acc > majority


def test_churn_model_runs_after_observed_metrics(spark):
    import datetime as dt

    from pyspark.sql import Observation

    from guildlens.tables import USER_ACTIVITY, USER_GUILD, VOICE_USERS

    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    days = [dt.datetime(2024, 1, d, 3) for d in (1, 2, 3)]
    ug = spark.createDataFrame([(day, u, 1, "n", None, None, "r", None, None, None, None)
                                for i, day in enumerate(days) for u in range(9 - 2 * i)], USER_GUILD)
    vu = spark.createDataFrame([(dt.datetime(2023, 12, 31, 12), u, 1, "c", 5) for u in range(4)], VOICE_USERS)
    out = models.churn_model(ug, vu, spark.createDataFrame([], USER_ACTIVITY)).collect()
    assert sorted(r.user_id for r in out) == [0, 1, 2, 3, 4]
    assert all(0 < r.churn_probability < 1 for r in out)
