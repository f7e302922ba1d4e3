"""Erasure of users from all stored and landed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

BY_USER = ("voice_users", "late_voice_samples", "user_activity", "user_guild")
TABLES = (*BY_USER, "server_full_info", "roster_lines", "server_snapshots")


def _without(name: str, table: DataFrame, ids: list[int]) -> tuple[Column, Column, dict[str, Column]]:
    """(rows to remove, kept rows to change, new columns) for one table; both conditions are never null."""
    def one_of(c: Column) -> Column:
        return F.coalesce(c.isin(ids), F.lit(False)) if ids else F.lit(False)

    never = F.lit(False)
    if name in BY_USER:
        return one_of(F.col("user_id")), never, {}
    if name == "roster_lines":
        first = F.substring_index("line", "\t", 1)
        named = first.isin([str(i) for i in ids]) if ids else never
        return F.coalesce((F.col("line_no") > 0) & named, never), never, {}
    owner = {"owner_id": F.when(~one_of(F.col("owner_id")), F.col("owner_id"))}
    if name == "server_full_info":
        return never, one_of(F.col("owner_id")), owner
    in_members = F.exists("members", lambda m: one_of(m["id"]))
    in_voice = F.exists("voice_channels", lambda c: F.coalesce(F.exists(c["member_ids"], one_of), never))
    changed = one_of(F.col("owner_id")) | F.coalesce(in_members, never) | F.coalesce(in_voice, never)
    return never, changed, owner | {
        "members": F.filter("members", lambda m: ~one_of(m["id"])),
        "voice_channels": F.transform("voice_channels", lambda c: c.withField(
            "member_ids", F.filter(c["member_ids"], lambda m: ~one_of(m))))}


def forget_users(tables: dict[str, DataFrame], users: Iterable[int], root: str) -> DataFrame:
    """Write every table anew below ``root`` without the users; return what was removed.

    Rows about a user go, and so do their ids inside nested lists; a server
    whose owner is forgotten keeps its row with a NULL owner. All other values
    stay as they are. ``root`` then holds a full set of tables, which replaces
    the old one; removing the old files is up to their keeper. ``users`` are
    people's requests, few next to the tables, and travel inside the filters.
    Each table is read once: the counts are taken while it is written.
    """
    ids, report = sorted({int(u) for u in users}), []
    for name, table in tables.items():
        gone, changed, columns = _without(name, table, ids)
        counts = Observation(f"forgotten in {name}")
        marked = table.withColumns({"_gone": gone, "_changed": changed}).observe(
            counts, F.count(F.lit(1)).alias("before"), F.count_if("_gone").alias("gone"), F.count_if("_changed").alias("changed"))
        kept = marked.filter(~F.col("_gone")).withColumns(columns).select(*table.columns)
        kept.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        n = counts.get
        report.append((name, n["before"], n["gone"], n["changed"], n["before"] - n["gone"]))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_changed long, rows_after long")
