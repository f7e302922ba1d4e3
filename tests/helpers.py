"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "voice_users", "user_activity", "server_info", "user_guild", "server_full_info",
    "roster_lines", "channel_responses", "server_snapshots", "late_voice_samples",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    if ordered:
        assert spark_rows == duck_rows
    else:
        a, b = Counter(spark_rows), Counter(duck_rows)
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        assert not only_spark and not only_duck, (
            f"spark-only {only_spark}\nduck-only {only_duck}\n"
            f"counts {len(spark_rows)} vs {len(duck_rows)}"
        )
