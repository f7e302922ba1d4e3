"""Models over community activity, trained and applied with Spark ML.

* ``game_taste_clusters``: k-means over each user's set of games.
* ``churn_model``: logistic regression predicting which current members
  are missing from their server's next roster load.
* ``faction_classifier``: logistic regression predicting an unclassified
  server's faction from its member and voice overlap with each faction's
  servers.
* ``server_recommendations``: implicit-feedback ALS over voice time.

Features are built with joins and aggregations, and the models are Spark
ML estimators, so no per-row Python runs anywhere.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from ..functions.indexing import dense_index
from ..session import fresh_dir
from .games import game_rows
from .report import current_season

SEED = 7


def _fitted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The fitted model as read back from the shared folder.

    A model just fitted keeps its training summary, and with it the session,
    which can't go to tasks once it has observed the metrics of any query.
    """
    path = fresh_dir(train.sparkSession, "model")
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


# --- game taste --------------------------------------------------------------

def game_taste_clusters(user_activity: DataFrame, k: int = 8, buckets: int = 1 << 16) -> DataFrame:
    """Cluster users by the set of games they play.

    Each user is a binary bag of all their games, hashed into ``buckets``
    places and L2-normalised so that heavy and light players compare by taste.
    Output: user_id, cluster, games (distinct games played), top_game (the
    user's game with most samples, ties by name).
    """
    g = game_rows(user_activity)
    per_user = g.groupBy("user_id").agg(F.collect_set("game").alias("games"))
    top = (g.groupBy("user_id", "game").agg(F.countDistinct("datetime").alias("n"))
           .groupBy("user_id").agg(F.min_by("game", F.struct(-F.col("n"), F.col("game"))).alias("top_game")))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="games", outputCol="bag", numFeatures=buckets, binary=True),
        Normalizer(inputCol="bag", outputCol="features"),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(per_user)
    return (model.transform(per_user).join(top, "user_id")
            .select("user_id", F.col("cluster").cast("int"), F.size("games").alias("games"), "top_game"))


# --- churn -------------------------------------------------------------------

CHURN_FEATURES = ("voice_ticks_7d", "voice_days_7d", "game_samples_7d", "tenure_days",
                  "has_roles", "account_days")
LOOKBACK_DAYS = 7


def _trailing(daily: DataFrame, keys: list[str], value_cols: list[str], days: DataFrame) -> DataFrame:
    """Sum daily values over the LOOKBACK_DAYS days before each ``day`` of ``days``.

    Each daily row is copied to the days it contributes to (a bounded
    7-fold expansion) and summed there: an equi-join instead of a range join.
    """
    shifted = daily.select(*keys, *value_cols, F.explode(F.sequence(
        F.date_add("day", 1), F.date_add("day", LOOKBACK_DAYS))).alias("for_day")).withColumnRenamed("for_day", "day")
    return shifted.join(days, "day", "left_semi").groupBy(*keys, "day").agg(
        *[F.sum(c).alias(c) for c in value_cols])


def churn_examples(user_guild: DataFrame, voice_users: DataFrame,
                   user_activity: DataFrame) -> DataFrame:
    """One row per (server, roster day, member) with features and the label.

    ``missing_next`` is 1 when the member is absent from the server's next
    roster date, NULL on the server's latest date (no next load yet).
    """
    dated = user_guild.withColumn("day", utc_date("datetime"))
    members = dated.groupBy("server_id", "day", "user_id").agg(
        F.max(F.col("user_role_name").isNotNull() & (F.col("user_role_name") != "")).cast("int").alias("has_roles"),
        F.max("joined_at").alias("joined_at"), F.max("created_at").alias("created_at"))
    days = members.select("server_id", "day").distinct()
    nxt = days.withColumnRenamed("day", "next_day")
    next_day = (days.join(nxt, "server_id").filter(F.col("next_day") > F.col("day"))
                .groupBy("server_id", "day").agg(F.min("next_day").alias("next_day")))
    present_next = members.select("server_id", F.col("day").alias("next_day"), "user_id",
                                  F.lit(1).alias("_present"))
    # By user first: the days of a user are then counted and summed without moving samples again.
    voice_daily = voice_users.select("server_id", "user_id", "datetime").repartition("user_id").groupBy("server_id", "user_id", utc_date("datetime").alias("day")).agg(
        F.countDistinct("datetime").alias("voice_ticks_7d"), F.lit(1).alias("voice_days_7d"))
    game_daily = user_activity.select("user_id", "datetime").repartition("user_id").groupBy("user_id", utc_date("datetime").alias("day")).agg(
        F.countDistinct("datetime").alias("game_samples_7d"))
    roster_days = F.broadcast(dated.select("day").distinct())  # one row for each date of the history
    voice_7d = _trailing(voice_daily, ["server_id", "user_id"], ["voice_ticks_7d", "voice_days_7d"], roster_days)
    game_7d = _trailing(game_daily, ["user_id"], ["game_samples_7d"], roster_days)
    ex = (members.join(next_day, ["server_id", "day"], "left")
          .join(present_next, ["server_id", "next_day", "user_id"], "left")
          .join(voice_7d, ["server_id", "user_id", "day"], "left")
          .join(game_7d, ["user_id", "day"], "left"))
    return ex.select(
        "server_id", "day", "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("voice_ticks_7d", "voice_days_7d", "game_samples_7d")],
        F.coalesce(F.datediff("day", utc_date("joined_at")), F.lit(0)).cast("double").alias("tenure_days"),
        F.col("has_roles").cast("double"),
        F.coalesce(F.datediff("day", utc_date("created_at")), F.lit(0)).cast("double").alias("account_days"),
        F.when(F.col("next_day").isNotNull(),
               F.when(F.col("_present").isNull(), 1.0).otherwise(0.0)).alias("missing_next"),
    )


def _churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="missing_next", featuresCol="features", maxIter=50,
                           regParam=0.01, standardization=True),
    ])


def churn_model(user_guild: DataFrame, voice_users: DataFrame, user_activity: DataFrame) -> DataFrame:
    """Churn probability of every member at their server's latest roster date."""
    ex = churn_examples(user_guild, voice_users, user_activity).cache()
    train = ex.filter(F.col("missing_next").isNotNull())
    latest = ex.groupBy("server_id").agg(F.max("day").alias("day"))
    current = ex.join(latest, ["server_id", "day"], "left_semi")
    model = _fitted(_churn_pipeline(), train)
    return model.transform(current).select(
        "server_id", "user_id", "day",
        vector_to_array("probability")[1].alias("churn_probability"),
        *CHURN_FEATURES,
    )


def churn_holdout_auc(user_guild: DataFrame, voice_users: DataFrame, user_activity: DataFrame,
                      holdout_days: int = 3) -> float:
    """Area under ROC on the last labelled days, training on the earlier ones."""
    ex = churn_examples(user_guild, voice_users, user_activity).filter(F.col("missing_next").isNotNull())
    cut = ex.agg(F.max("day")).first()[0] - _dt.timedelta(days=holdout_days)
    model = _fitted(_churn_pipeline(), ex.filter(F.col("day") <= cut))
    scored = model.transform(ex.filter(F.col("day") > cut))
    return BinaryClassificationEvaluator(labelCol="missing_next",
                                         rawPredictionCol="rawPrediction").evaluate(scored)


# --- faction classifier ------------------------------------------------------

def _faction_shares(pairs: DataFrame, labels: DataFrame, factions: list[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Per server: share of its users who also appear on each faction's other servers.

    Overlaps are counted per user (a user's servers are few), never by
    comparing every pair of servers.
    """
    other = pairs.join(labels, "server_id").select(F.col("server_id").alias("other"), "user_id", "faction")
    touch = (pairs.join(other, "user_id").filter(F.col("other") != F.col("server_id"))
             .select("server_id", "user_id", "faction").distinct()
             .groupBy("server_id").pivot("faction", factions).count())
    sizes = pairs.groupBy("server_id").agg(F.count("*").alias("_n"))
    cols = [f"{prefix}_{i}" for i in range(len(factions))]
    shares = sizes.join(touch, "server_id", "left").select(
        "server_id",
        *[(F.coalesce(F.col(f"`{f}`"), F.lit(0)) / F.col("_n")).alias(c) for f, c in zip(factions, cols)])
    return shares, cols


def faction_features(user_guild: DataFrame, server_full_info: DataFrame, day: _dt.date | str,
                     voice_users: DataFrame | None = None,
                     voice_days: int = 7) -> tuple[DataFrame, list[str]]:
    """Per server: member (and voice) overlap with each faction's servers.

    Member shares use the roster of ``day``; voice shares use the voice
    users of the ``voice_days`` days up to ``day``. Servers without voice
    get zero voice shares.
    """
    dim = current_season(server_full_info)
    labels = dim.filter(F.col("faction").isNotNull()).select("server_id", "faction").distinct()
    factions = sorted(r["faction"] for r in labels.select("faction").distinct().collect())
    the_day = F.to_date(F.lit(str(day)))
    m = (user_guild.filter(utc_date("datetime") == the_day).select("server_id", "user_id").distinct())
    feats, cols = _faction_shares(m, labels, factions, "share")
    if voice_users is not None:
        v = (voice_users.filter(utc_date("datetime").between(F.date_sub(the_day, voice_days - 1), the_day))
             .select("server_id", "user_id").distinct())
        vshares, vcols = _faction_shares(v, labels, factions, "voice_share")
        feats = feats.join(vshares, "server_id", "left").fillna(0.0, subset=vcols)
        cols = cols + vcols
    return feats.join(labels, "server_id", "left"), cols


def faction_classifier(user_guild: DataFrame, server_full_info: DataFrame,
                       day: _dt.date | str, voice_users: DataFrame | None = None) -> DataFrame:
    """Predicted faction for every server on the roster day, classified or not.

    Trained on servers whose current-season faction is known (a server with
    several factions contributes one example per faction). Output: server_id,
    faction (known, else NULL), predicted_faction, confidence, labelled.
    """
    feats, cols = faction_features(user_guild, server_full_info, day, voice_users)
    train = feats.filter(F.col("faction").isNotNull())
    indexer = StringIndexer(inputCol="faction", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.05)
    model = _fitted(Pipeline(stages=[lr]), assembler.transform(indexer.transform(train)))
    names = F.array(*[F.lit(x) for x in indexer.labels])
    scored = model.transform(assembler.transform(feats))
    best = F.array_max(vector_to_array("probability"))
    return scored.select(
        "server_id", "faction",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_faction"),
        best.alias("confidence"),
        F.col("faction").isNotNull().alias("labelled"),
    )


# --- recommendations ---------------------------------------------------------

def server_recommendations(voice_users: DataFrame, user_guild: DataFrame, k: int = 5,
                           rank: int = 16) -> DataFrame:
    """Top-k servers per voice user from implicit feedback (voice ticks).

    ALS needs integer ids, so user and server ids get dense indexes first.
    Output: user_id, rank, server_id, score, is_member (the user is in the
    server's roster on some date).
    """
    ticks = voice_users.groupBy("user_id", "server_id").agg(
        F.countDistinct("datetime").alias("ticks"))
    users = dense_index(ticks, "user_id", "u")
    servers = dense_index(ticks, "server_id", "s")
    ratings = ticks.join(users, "user_id").join(servers, "server_id").select(
        "u", "s", F.log1p("ticks").alias("r"))
    als = ALS(userCol="u", itemCol="s", ratingCol="r", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=SEED, coldStartStrategy="drop")
    recs = als.fit(ratings).recommendForAllUsers(k)
    flat = recs.select("u", F.posexplode("recommendations").alias("pos", "rec")).select(
        "u", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.s").alias("s"),
        F.col("rec.rating").alias("score"))
    members = user_guild.select("user_id", "server_id").distinct().withColumn("is_member", F.lit(True))
    return (flat.join(users, "u").join(servers, "s")
            .join(members, ["user_id", "server_id"], "left")
            .select("user_id", "rank", "server_id", "score",
                    F.coalesce("is_member", F.lit(False)).alias("is_member")))


def recommendation_hit_rate(voice_users: DataFrame, user_guild: DataFrame, k: int = 5,
                            holdout_days: int = 7) -> tuple[float, float]:
    """Held-out quality of ``server_recommendations`` against popularity.

    Trains on voice before the last ``holdout_days`` days; for users in voice
    in both periods, a hit is a recommended server they used in the held-out
    days. Returns (model hit rate, hit rate of the k most popular servers).
    """
    last = voice_users.agg(F.max(utc_date("datetime"))).first()[0]
    cut = last - _dt.timedelta(days=holdout_days)
    train = voice_users.filter(utc_date("datetime") <= F.lit(cut))
    test = voice_users.filter(utc_date("datetime") > F.lit(cut)).select("user_id", "server_id").distinct()
    both = train.select("user_id").distinct().join(test.select("user_id").distinct(), "user_id")
    recs = server_recommendations(train, user_guild, k).select("user_id", "server_id")
    popular = (train.groupBy("server_id").agg(F.countDistinct("user_id").alias("n"))
               .orderBy(F.desc("n"), "server_id").limit(k).select("server_id"))

    def rate(cands: DataFrame) -> float:
        hits = cands.join(test, ["user_id", "server_id"]).select("user_id").distinct()
        users = both.count()
        return hits.join(both, "user_id").count() / users if users else 0.0

    return rate(recs.join(both, "user_id")), rate(both.join(F.broadcast(popular)))


def faction_cv_accuracy(user_guild: DataFrame, server_full_info: DataFrame, day: _dt.date | str,
                        folds: int = 3, voice_users: DataFrame | None = None) -> tuple[float, float]:
    """k-fold accuracy of the faction classifier against the majority faction.

    Servers are split into folds by a hash of their id; each fold is
    predicted by a model trained on the others. Returns (model accuracy,
    accuracy of always predicting the training majority).
    """
    feats, cols = faction_features(user_guild, server_full_info, day, voice_users)
    labelled = feats.filter(F.col("faction").isNotNull()).withColumn(
        "_fold", F.pmod(F.xxhash64("server_id"), F.lit(folds)))
    right = base = total = 0
    for f in range(folds):
        train, test = labelled.filter(F.col("_fold") != f), labelled.filter(F.col("_fold") == f)
        if train.select("faction").distinct().count() < 2 or test.isEmpty():
            continue
        indexer = StringIndexer(inputCol="faction", outputCol="label").fit(train)
        assembler = VectorAssembler(inputCols=cols, outputCol="features")
        model = _fitted(
            Pipeline(stages=[LogisticRegression(family="multinomial", maxIter=100, regParam=0.05)]),
            assembler.transform(indexer.transform(train)))
        names = F.array(*[F.lit(x) for x in indexer.labels])
        scored = model.transform(assembler.transform(test)).select(
            "faction", F.element_at(names, F.col("prediction").cast("int") + 1).alias("p"))
        majority = indexer.labels[0]
        right += scored.filter(F.col("faction") == F.col("p")).count()
        base += scored.filter(F.col("faction") == F.lit(majority)).count()
        total += scored.count()
    return (right / total, base / total) if total else (0.0, 0.0)
