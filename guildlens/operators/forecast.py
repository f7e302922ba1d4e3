"""A weekly seasonal forecast of voice users, fitted for all servers at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_HOURS = 168
KEEPS = (0.25, 0.5, 0.8)  # how much an hour counts against the same hour one week later
_HOUR_S = 3600


def _hours(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(F.date_trunc("hour", ts)) / _HOUR_S)


def _weights(keep: float, weeks: Column) -> Column:
    """1 + keep + keep ** 2 + ... over so many weeks."""
    return (1 - F.pow(F.lit(keep), weeks)) / (1 - keep)


def voice_forecast(voice_users: DataFrame, from_hour: _dt.datetime | str) -> DataFrame:
    """Users expected on each server in each of the 168 hours from ``from_hour`` on.

    The forecast of an hour is the mean of that hour in earlier weeks, in which
    newer weeks count more. How much more is fitted for each server: of a few
    rates, the one that would have forecast the last week best from the weeks
    before it. Hours without samples count as 0. An hour of the week that a
    server has not lived through yet gets its mean over all its hours. Samples
    from ``from_hour`` on are ignored.
    """
    start = F.lit(from_hour).cast("timestamp")
    start_no = F.floor(F.unix_seconds(start) / _HOUR_S)
    hourly = (voice_users.filter(F.col("datetime") < start)
              .groupBy("server_id", _hours("datetime").alias("hour_no")).agg(F.countDistinct("user_id").alias("users")))
    slot = F.pmod(F.col("hour_no") - start_no, F.lit(WEEK_HOURS))
    week = F.floor((start_no - 1 - F.col("hour_no")) / WEEK_HOURS)  # 0 is the last week
    servers = hourly.groupBy("server_id").agg(F.min("hour_no").alias("first_no"), F.sum("users").alias("total"))
    sums = hourly.groupBy("server_id", slot.alias("slot")).agg(
        F.sum(F.when(week == 0, F.col("users"))).alias("newest"),
        *(F.sum(F.pow(F.lit(keep), week) * F.col("users")).alias(f"sum{i}") for i, keep in enumerate(KEEPS)))
    weeks = F.floor((start_no + F.col("slot") - F.col("first_no")) / WEEK_HOURS)
    slots = (servers.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)).cast("array<bigint>")))
             .join(sums, ["server_id", "slot"], "left").fillna(0).withColumn("weeks", weeks))

    def missed(i: int, keep: float) -> Column:
        """How far the weeks before the last one were from it, in hours that have both."""
        before = F.try_divide((F.col(f"sum{i}") - F.col("newest")) / keep, _weights(keep, F.col("weeks") - 1))
        return F.sum(F.when(F.col("weeks") > 1, F.abs(before - F.col("newest"))))

    errors = slots.groupBy("server_id").agg(F.array(*(F.coalesce(missed(i, k), F.lit(0.0)) for i, k in enumerate(KEEPS))).alias("errors"))
    chosen = errors.select("server_id", F.array_position("errors", F.array_min("errors")).cast("int").alias("rate"))
    means = F.array(*(F.try_divide(F.col(f"sum{i}"), _weights(k, F.col("weeks"))) for i, k in enumerate(KEEPS)))
    lived = F.col("total") / F.greatest(start_no - F.col("first_no"), F.lit(1))
    return slots.join(chosen, "server_id").select(
        "server_id", F.timestamp_seconds((start_no + F.col("slot")) * _HOUR_S).alias("hour_start"),
        F.when(F.col("weeks") > 0, F.get(means, F.col("rate") - 1)).otherwise(lived).alias("users_expected"))
