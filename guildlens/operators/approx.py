"""Approximate counts for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date


def approx_daily_voice_users(voice_users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct voice users per server and UTC day (HyperLogLog++).

    The sketches merge map-side, so the shuffle carries one small sketch per
    (server, day) and task; repeated rows cannot move the estimate.
    """
    return voice_users.groupBy("server_id", utc_date("datetime").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
