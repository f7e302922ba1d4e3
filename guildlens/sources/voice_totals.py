"""Standing voice totals for dashboards, revised when late samples arrive.

A total counts the distinct users and samples of one hour, day or week on one
server, or on all servers together (``server_id`` NULL). Late samples touch few
periods, so only their totals are computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from ..session import is_written, stored
from . import sinks

PERIODS = ("hour", "day", "week")
SAMPLE = ("datetime", "server_id", "user_id")
TOTAL = ("period", "period_start", "server_id")


def _periods(rows: DataFrame) -> DataFrame:
    """Each row once for every total that counts it."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "datetime").alias("period_start")) for p in PERIODS])
    return (rows.withColumn("_p", F.explode(starts))
            .withColumn("server_id", F.explode(F.array(F.col("server_id"), F.lit(None).cast("long"))))
            .select("*", "_p.*").drop("_p"))


def voice_totals(voice_users: DataFrame, late_samples: DataFrame) -> DataFrame:
    """Totals before and after the late samples.

    Samples are brought together by user and counted by hour there; days, weeks
    and all servers together follow from the hours. So the samples move once,
    and no total waits for one task.
    """
    known = voice_users.select(*SAMPLE, F.lit(True).alias("known"))
    late = late_samples.select(*SAMPLE, F.lit(False).alias("known"))
    samples = known.unionByName(late).repartition("user_id").groupBy(*SAMPLE).agg(F.max("known").alias("known"))
    hours = samples.groupBy(F.date_trunc("hour", "datetime").alias("datetime"), "server_id", "user_id").agg(
        F.count("*").alias("after"), F.count_if("known").alias("before"))
    users = _periods(hours).groupBy(*TOTAL, "user_id").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
    return users.groupBy(*TOTAL).agg(
        F.count_if(F.col("before") > 0).alias("users_before"), F.count("*").alias("users_after"),
        F.sum("before").alias("samples_before"), F.sum("after").alias("samples_after"))


def changed_totals(voice_users: DataFrame, late_samples: DataFrame) -> DataFrame:
    """The totals that late samples change.

    A sample changes no total outside its own week, so stored samples of other
    weeks are left out before anything is counted.
    """
    week = F.date_trunc("week", "datetime")
    weeks = late_samples.select(week.alias("_w")).distinct()
    near = voice_users.join(weeks, week == F.col("_w"), "left_semi")
    return voice_totals(near, late_samples).filter(F.col("samples_after") > F.col("samples_before")).select(
        *TOTAL, "users_before", "users_after", "samples_before", "samples_after")


def _write(totals: DataFrame, path: str) -> None:
    totals.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (totals.withColumn("start_date", utc_date("period_start")).repartition("period", "start_date")
     .write.mode("overwrite").partitionBy("period", "start_date").parquet(path))


def read_totals(spark, path: str) -> DataFrame:
    """The standing totals: period, period_start, server_id, users, samples."""
    return spark.read.schema("period_start timestamp, server_id long, users long, samples long, period string, start_date date").parquet(
        path).select(*TOTAL, "users", "samples", "start_date")


def refresh(voice_users: DataFrame, late_samples: DataFrame, root: str) -> DataFrame:
    """Take late samples into the standing samples and totals below ``root``; return the totals that changed.

    Both tables begin with the stored samples. Totals are rewritten first, in
    the partitions that hold a changed one, and the samples join the standing
    ones last: a run that was cut off finds the same changes again. So batches
    may come in any order and more than once.
    """
    spark = voice_users.sparkSession
    samples, totals = f"{root}/voice_users", f"{root}/totals"
    sinks.start_table(voice_users, samples)
    standing = sinks.read_batches(spark, samples, voice_users.schema).select(voice_users.columns)
    if not is_written(spark, totals):
        _write(voice_totals(standing, standing.limit(0)).select(
            *TOTAL, F.col("users_after").alias("users"), F.col("samples_after").alias("samples")), totals)
    changed = stored(changed_totals(standing, late_samples), "changed-totals")
    if changed.isEmpty():
        return changed
    new = changed.select(*TOTAL, F.col("users_after").alias("users"), F.col("samples_after").alias("samples"))
    dates = new.select("period", utc_date("period_start").alias("start_date")).distinct()
    touched = read_totals(spark, totals).join(dates, ["period", "start_date"], "left_semi").drop("start_date").alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"n.{c}")) for c in TOTAL]
    kept = touched.join(new.alias("n"), same, "left_anti")
    _write(stored(kept.unionByName(new), "revised-totals"), totals)
    sinks.merge_into_date_partitions(spark, samples, late_samples.select(voice_users.columns))
    return changed


DASHBOARD_REFRESH_SQL = """
WITH a AS (SELECT datetime, server_id, user_id, true AS known FROM voice_users
           UNION ALL SELECT datetime, server_id, user_id, false FROM late_voice_samples),
s AS (SELECT datetime, server_id, user_id, bool_or(known) AS known FROM a GROUP BY ALL),
e AS (SELECT p.period, date_trunc(p.period, datetime) AS period_start, server_id, user_id, datetime, known, server_id AS home
      FROM s, (VALUES ('hour'), ('day'), ('week')) p(period)),
b AS (FROM e UNION ALL SELECT * REPLACE (NULL AS server_id) FROM e)
SELECT period, CAST(period_start AS TIMESTAMPTZ) AS period_start, server_id,
       count(DISTINCT user_id) FILTER (known) AS users_before, count(DISTINCT user_id) AS users_after,
       count(*) FILTER (known) AS samples_before, count(*) AS samples_after
FROM b GROUP BY ALL HAVING count(*) > count(*) FILTER (known)
"""
