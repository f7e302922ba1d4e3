"""A copy of the stored history for research by others, with pseudonyms for users.

A pseudonym is the keyed hash HMAC-SHA-256 of the user id. Who lacks the secret
can't find an id by hashing all ids. The secret is no part of a query's text:
the keys made from it travel as data, so plans and event logs don't show them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Released tables with the column that names a user, if any.
USERS_IN = {"voice_users": "user_id", "user_activity": "user_id", "user_guild": "user_id", "server_full_info": "owner_id",
            "server_info": None}
LEFT_OUT = ("user_name", "user_display_name", "avatar")


def pseudonyms(spark: SparkSession, secret: str):
    """A function from a column of ids to their pseudonyms; NULL stays NULL."""
    if not secret:
        raise ValueError("a release needs a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    keys = spark.createDataFrame([tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    inner, outer = (keys.select(c).scalar() for c in keys.columns)

    def pseudonym(user: Column) -> Column:
        text = F.encode(user.cast("string"), "UTF-8")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)

    return pseudonym


def research_release(tables: dict[str, DataFrame], secret: str, root: str) -> DataFrame:
    """Write the released tables below ``root``; return their users with the rows of each.

    User ids become text in their own columns, and names and avatars are left
    out. Other values and repeated rows stay, so joins and distinct counts over
    users give what they gave before. No list of ids and pseudonyms is written.
    """
    spark = next(iter(tables.values())).sparkSession
    pseudonym, mentions = pseudonyms(spark, secret), []
    for name, user in USERS_IN.items():
        path, table = f"{root}/{name}.parquet", tables[name].drop(*LEFT_OUT)
        released = table.withColumn(user, pseudonym(F.col(user))) if user else table
        released.write.mode("overwrite").parquet(path)
        if user:
            mentions.append(spark.read.schema(released.schema).parquet(path).select(
                F.col(user).alias("user_ref"), F.lit(name).alias("name")).filter("user_ref IS NOT NULL"))
    columns = {"voice_users": "voice_rows", "user_activity": "activity_rows", "user_guild": "roster_rows", "server_full_info": "owner_rows"}
    return reduce(DataFrame.unionByName, mentions).groupBy("user_ref").agg(
        *[F.count_if(F.col("name") == name).alias(count) for name, count in columns.items()])
