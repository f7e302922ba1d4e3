"""Game-activity analyses over ``user_activity``.

A stored row joins the names of the games a member was playing with ', ';
``games_of`` splits them back (exploding is a narrow, per-row step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import games_of, utc_date


def game_rows(user_activity: DataFrame) -> DataFrame:
    """One row per (sample, game) of the activity table."""
    return user_activity.select(
        "datetime", "user_id", F.explode(games_of("user_activity_name")).alias("game")
    )


def top_games(user_activity: DataFrame, k: int = 10) -> DataFrame:
    """The k games with most distinct players (ties by code point), ranked.

    The ranking window runs after the top-k limit, on at most k rows.
    """
    per_game = game_rows(user_activity).groupBy("game").agg(
        F.countDistinct("user_id").alias("players"),
        F.countDistinct("datetime", "user_id").alias("samples"),
    )
    top = per_game.orderBy(F.desc("players"), F.asc("game")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("players"), F.asc("game")))
    return top.select(rank.cast("int").alias("rank"), "game", "players", "samples")


def top_games_sql(k: int = 10) -> str:
    return f"""
WITH g AS (
    SELECT datetime, user_id, unnest(string_split(user_activity_name, ', ')) AS game
    FROM user_activity
),
p AS (
    SELECT game, count(DISTINCT user_id) AS players, count(DISTINCT (datetime, user_id)) AS samples
    FROM g WHERE game <> '' GROUP BY game
)
SELECT CAST(row_number() OVER (ORDER BY players DESC, game) AS INTEGER) AS rank, game, players, samples
FROM p ORDER BY players DESC, game LIMIT {int(k)}
"""


def daily_game_players(user_activity: DataFrame) -> DataFrame:
    """Distinct players and samples per UTC day and game."""
    return game_rows(user_activity).groupBy(utc_date("datetime").alias("day"), "game").agg(
        F.countDistinct("user_id").alias("players"),
        F.countDistinct("datetime", "user_id").alias("samples"),
    )


DAILY_GAME_PLAYERS_SQL = """
WITH g AS (
    SELECT datetime, user_id, unnest(string_split(user_activity_name, ', ')) AS game
    FROM user_activity
)
SELECT CAST(datetime AS DATE) AS day, game, count(DISTINCT user_id) AS players,
       count(DISTINCT (datetime, user_id)) AS samples
FROM g WHERE game <> '' GROUP BY 1, 2
"""


def games_in_voice(voice_users: DataFrame, user_activity: DataFrame) -> DataFrame:
    """Games played in each server's voice channels, and how often users play one together.

    A party is two or more users who play the same game in one channel at one
    sample time. Samples are joined on user and time, so a busy server or a
    popular game spreads over its users; players and parties are counted in
    two steps, the first of which works on such small groups.
    """
    # Dealt out for the join first, the samples are in place for dropping repeats as well.
    sample = ["datetime", "user_id"]
    in_voice = voice_users.select(*sample, "server_id", "voice_id").repartition(*sample).distinct()
    playing = user_activity.repartition(*sample).transform(game_rows).distinct()
    together = in_voice.join(playing, sample)
    parties = (together.groupBy("server_id", "game", "datetime", "voice_id").agg(F.count("*").alias("size"))
               .groupBy("server_id", "game").agg(
                   F.count_if(F.col("size") > 1).alias("parties"), F.max("size").alias("largest_party")))
    players = (together.groupBy("server_id", "game", "user_id").agg(F.countDistinct("datetime").alias("samples"))
               .groupBy("server_id", "game").agg(F.count("*").alias("players"), F.sum("samples").alias("samples")))
    return players.join(parties, ["server_id", "game"]).select(
        "server_id", "game", "players", "samples", "parties", "largest_party")


GAMES_IN_VOICE_SQL = """
WITH g AS (
    SELECT DISTINCT datetime, user_id, unnest(string_split(user_activity_name, ', ')) AS game FROM user_activity
),
j AS (SELECT DISTINCT v.server_id, v.voice_id, v.datetime, v.user_id, g.game
      FROM voice_users v JOIN g ON g.user_id = v.user_id AND g.datetime = v.datetime WHERE g.game <> ''),
p AS (SELECT server_id, game, voice_id, datetime, count(DISTINCT user_id) AS size FROM j GROUP BY ALL),
q AS (SELECT server_id, game, count(*) FILTER (size > 1) AS parties, max(size) AS largest_party FROM p GROUP BY ALL)
SELECT server_id, game, count(DISTINCT user_id) AS players, count(DISTINCT (datetime, user_id)) AS samples,
       any_value(parties) AS parties, any_value(largest_party) AS largest_party
FROM j JOIN q USING (server_id, game) GROUP BY server_id, game
"""


def approx_top_games(user_activity: DataFrame, k: int = 10, sketch_bits: int = 16) -> DataFrame:
    """Top-k games by estimated distinct players, in one pass.

    Players are counted with HyperLogLog sketches that merge map-side, so
    the shuffle carries one sketch per game and task instead of user ids.
    A sketch grows with its players up to 2 ** ``sketch_bits`` registers, so
    the many games with few players take little room. The default's relative
    error (0.4%) keeps each estimate well inside 3%.
    """
    per_game = game_rows(user_activity).groupBy("game").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("players_estimate")
    )
    top = per_game.orderBy(F.desc("players_estimate"), F.asc("game")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("players_estimate"), F.asc("game")))
    return top.select(rank.cast("int").alias("rank"), "game", "players_estimate")
