"""Approximate queries stay inside their error bounds against exact results."""

import os

from pyspark.sql import functions as F

from guildlens.functions import utc_date
from guildlens.operators import approx, games, graph
from guildlens.tables import read_table


def _t(spark, data_dir, name, sf="sf0.01"):
    return read_table(spark, os.path.join(data_dir, sf), name)


def test_daily_voice_estimate_bound(spark, data_dir):
    vu = _t(spark, data_dir, "voice_users")
    est = approx.approx_daily_voice_users(vu)
    exact = vu.groupBy("server_id", utc_date("datetime").alias("day")).agg(
        F.countDistinct("user_id").alias("n"))
    joined = exact.join(est, ["server_id", "day"], "full")
    assert joined.filter(F.col("n").isNull() | F.col("users_estimate").isNull()).count() == 0
    bad = joined.filter(F.abs(F.col("users_estimate") - F.col("n")) > 0.05 * F.col("n") + 2)
    assert bad.count() == 0
    # repeated rows do not move the estimate
    twice = approx.approx_daily_voice_users(vu.unionByName(vu))
    assert sorted(twice.collect()) == sorted(est.collect())


def test_top_games_estimate_conditions(spark, data_dir):
    ua = _t(spark, data_dir, "user_activity")
    k = 10
    exact = {r.game: r.players for r in games.game_rows(ua).groupBy("game").agg(
        F.countDistinct("user_id").alias("players")).collect()}
    p = sorted(exact.values(), reverse=True)[k - 1]
    got = games.approx_top_games(ua, k).collect()
    assert len(got) <= k and [r.rank for r in got] == list(range(1, len(got) + 1))
    names = {r.game for r in got}
    for r in got:
        assert abs(r.players_estimate - exact[r.game]) <= 0.03 * exact[r.game]
        assert exact[r.game] >= 0.95 * p
    assert all(g in names for g, n in exact.items() if n >= 1.05 * p)


def test_server_similarity_against_exact(spark, data_dir):
    ug = _t(spark, data_dir, "user_guild")
    day = ug.agg(F.max(utc_date("datetime"))).first()[0]
    exact = {(r.server_a, r.server_b): r.jaccard
             for r in graph.server_overlap_matrix(ug, day).collect()}
    t = 0.2
    got = {(r.server_a, r.server_b): r.jaccard_estimate
           for r in graph.approx_server_similarity(ug, day, t).collect()}
    for pair, j in exact.items():
        if j >= t + 0.05:
            assert pair in got
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert exact.get(pair, 0.0) >= t - 0.05
        assert abs(j - exact[pair]) <= 0.05
