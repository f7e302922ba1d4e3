"""Daily full roster copies condensed into periods in which nothing changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import USER_GUILD

RECORD = tuple(c for c in USER_GUILD.names if c != "datetime")


def _loads(user_guild: DataFrame) -> DataFrame:
    """Each server's roster loads, numbered in order: a row per server and day, whatever the members."""
    in_order = Window.partitionBy("server_id").orderBy("datetime")
    return user_guild.select("server_id", "datetime").distinct().withColumn("load_no", F.row_number().over(in_order))


def membership_history(user_guild: DataFrame) -> DataFrame:
    """One row per record and unbroken run of its server's loads that hold it.

    A record is a roster row without its load time. Consecutive loads differ by
    one in number, so a record's load number less its rank among the record's
    loads stays the same until a load lacks it. Windows hold the loads of
    one record, never those of a whole server.
    """
    loads = _loads(user_guild)
    last = loads.groupBy("server_id").agg(F.max("load_no").alias("last_no"))
    record = Window.partitionBy(*RECORD).orderBy("load_no")
    return (user_guild.select("datetime", *RECORD).distinct()
            .join(loads, ["server_id", "datetime"])
            .withColumn("_run", F.col("load_no") - F.row_number().over(record))
            .groupBy(*RECORD, "_run").agg(
                F.min("datetime").alias("valid_from"), F.max("datetime").alias("valid_to"),
                F.count("*").alias("loads"), F.max("load_no").alias("_no"))
            .join(last, "server_id")
            .select(*RECORD, "valid_from", "valid_to", "loads", (F.col("_no") == F.col("last_no")).alias("current")))


def roster_at(history: DataFrame, server_id: int, load) -> DataFrame:
    """A server's distinct records in one load, rebuilt from the periods."""
    when = F.lit(load).cast("timestamp")
    return history.filter((F.col("server_id") == server_id) & when.between(F.col("valid_from"), F.col("valid_to"))).select(
        when.alias("datetime"), *RECORD)


MEMBERSHIP_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT server_id, datetime FROM user_guild),
n AS (SELECT *, lag(datetime) OVER w AS previous, lead(datetime) OVER w AS next FROM loads
      WINDOW w AS (PARTITION BY server_id ORDER BY datetime)),
r AS (SELECT DISTINCT {", ".join(RECORD)}, datetime FROM user_guild),
s AS (SELECT r.*, n.next, lag(r.datetime) OVER (PARTITION BY {", ".join("r." + c for c in RECORD)} ORDER BY r.datetime)
             IS DISTINCT FROM n.previous OR n.previous IS NULL AS starts
      FROM r JOIN n ON n.server_id = r.server_id AND n.datetime = r.datetime),
p AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY {", ".join(RECORD)} ORDER BY datetime) AS run FROM s)
SELECT {", ".join(RECORD)}, min(datetime) AS valid_from, max(datetime) AS valid_to, count(*) AS loads,
       bool_or(next IS NULL) AS current
FROM p GROUP BY {", ".join(RECORD)}, run
"""
