"""Graph analyses: who shares voice time, and which servers share members.

Pairs of servers come from a join on their users, which is bounded by the
servers one account belongs to. Pairs of users who share a channel grow with
the square of its users; they are counted block by block, where they are made. Connected
components are found by linking whole groups to their smallest node, each
round checkpointed to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import on_dates
from ..session import ensure_checkpoint_dir, stored

DEFAULT_MIN_TICKS = 3
# From how many users on a channel's pairs are made block by block.
_CROWD = 40
_PAIRS_IN_PART = 8_000_000
_EDGES_AT_ONCE = 1 << 20


def _date(v: _dt.date | str | Column) -> Column:
    return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))


def copresence_pairs(voice_users: DataFrame, min_ticks: int = DEFAULT_MIN_TICKS) -> DataFrame:
    """Pairs of users together in one channel at no fewer than min_ticks ticks.

    Pairs grow with the square of a channel's users, so they are made where they
    are counted and never shuffled. Users are dealt into blocks, and
    all pairs of two blocks are counted in one partition, to which a crowded channel
    sends the users of both blocks. Few users in a channel meet often, so their
    pairs are counted by channel first.

    Counting ticks per channel double-counts a tick only when both
    users sit in two channels at once; those rare rows (users in several
    channels at one tick) are paired on their own and subtracted, so the
    counts stay exact.
    """
    rooms = stored(voice_users.filter("datetime IS NOT NULL AND voice_id IS NOT NULL")
                   .groupBy("datetime", "voice_id").agg(F.collect_set("user_id").alias("users"))
                   .withColumn("size", F.size("users").cast("long")).filter("size > 1"), "shared-channels")
    total = rooms.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    parts = max(int(rooms.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / _PAIRS_IN_PART))
    blocks = math.ceil(2 * math.sqrt(parts))

    def block(user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(blocks))

    def counted(pairs: DataFrame, *columns: Column | str) -> DataFrame:
        i, j = block("user_a"), block("user_b")
        return pairs.select((F.least(i, j) * blocks + F.greatest(i, j)).alias("cell"), *columns,
                            F.array("user_a").alias("left"), F.array("user_b").alias("right"))

    small = (rooms.filter(F.col("size") <= _CROWD).repartition("voice_id")
             .select("datetime", "voice_id", "users", F.explode("users").alias("user_a"))
             .select("datetime", "voice_id", "user_a", F.explode("users").alias("user_b")).filter("user_a < user_b")
             .groupBy("voice_id", "user_a", "user_b").agg(
                 F.count("*").alias("n"), F.min("datetime").alias("lo"), F.max("datetime").alias("hi")))
    crowd = (rooms.filter(F.col("size") > _CROWD).select("datetime", "voice_id", F.explode("users").alias("user"))
             .groupBy("datetime", "voice_id", block("user").alias("block")).agg(F.collect_list("user").alias("users")))
    large = (crowd.withColumnsRenamed({"block": "i", "users": "left"})
             .join(crowd.withColumnsRenamed({"block": "j", "users": "right"}), ["datetime", "voice_id"]).filter("i <= j")
             .select((F.col("i") * blocks + F.col("j")).alias("cell"), "voice_id", F.lit(1).cast("long").alias("n"),
                     F.col("datetime").alias("lo"), F.col("datetime").alias("hi"), "left", "right"))
    seen = rooms.select("datetime", "voice_id", F.explode("users").alias("user"))
    split = seen.groupBy("datetime", "user").agg(F.collect_list("voice_id").alias("rooms")).filter(F.size("rooms") > 1)
    split = split.select("datetime", "user", F.explode("rooms").alias("voice_id"))
    repeats = (split.withColumnRenamed("user", "user_a").join(split.withColumnRenamed("user", "user_b"), ["datetime", "voice_id"])
               .filter("user_a < user_b").groupBy("user_a", "user_b", "datetime").agg(F.count("*").alias("k"))
               .filter("k > 1").groupBy("user_a", "user_b").agg(F.sum(1 - F.col("k")).alias("n")))
    never = F.lit(None).cast("timestamp")
    together = (counted(small, "voice_id", "n", "lo", "hi").unionByName(large)
                .unionByName(counted(repeats, F.lit(None).cast("long").alias("voice_id"), "n", never.alias("lo"), never.alias("hi")))
                .repartition(parts, "cell")
                .select("cell", "voice_id", "n", "lo", "hi", "right", F.explode("left").alias("a"))
                .select("cell", "voice_id", "n", "lo", "hi", "a", F.explode("right").alias("b"))
                # a block paired with itself holds each pair twice
                .filter((F.col("cell") % (blocks + 1) != 0) | (F.col("a") < F.col("b"))))
    return (
        together.groupBy("cell", F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b"), "voice_id")
        .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .groupBy("cell", "user_a", "user_b").agg(
            F.sum("n").alias("ticks_together"), F.count("voice_id").alias("channels"),
            F.min("lo").alias("first_together"), F.max("hi").alias("last_together"))
        .filter(F.col("ticks_together") >= F.lit(min_ticks)).drop("cell")
    )


def copresence_pairs_sql(min_ticks: int = DEFAULT_MIN_TICKS) -> str:
    return f"""
WITH s AS (SELECT DISTINCT datetime, voice_id, user_id FROM voice_users)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.datetime) AS ticks_together,
       count(DISTINCT a.voice_id) AS channels, min(a.datetime) AS first_together,
       max(a.datetime) AS last_together
FROM s a JOIN s b ON a.datetime = b.datetime AND a.voice_id = b.voice_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING count(DISTINCT a.datetime) >= {int(min_ticks)}
"""


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns (src, dst); ``nodes`` (id) adds isolated nodes.
    Two steps alternate until the edges stop changing. In the first, every
    node links its larger neighbours to the smallest node it knows; in the
    second, it links its smaller neighbours and itself to that node. Whole
    groups thus move to their smallest node together, and even a long chain
    ends as a star within a logarithmic number of rounds. Each round is
    checkpointed to the shared folder.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    cur = (edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
           .filter(F.col("hi") != F.col("lo")).distinct().checkpoint())
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select("id"))
    seen = None
    while True:
        state = cur.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = cur.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            cur.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        linked = large.join(root, "hi")
        cur = (root.select("hi", F.col("m").alias("lo"))
               .unionByName(linked.filter(F.col("lo") != F.col("m"))
                            .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
               .distinct().checkpoint())
    return (ids.filter(F.col("id").isNotNull()).distinct().join(cur, F.col("id") == F.col("hi"), "left")
            .select("id", F.coalesce("lo", "id").alias("label")))


def _component_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node to the smallest of its component, for the components of the edges (a, b)."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while len(a):
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    linked = label != np.arange(len(ids))
    return ids[linked], ids[label[linked]]


def fewer_edges(edges: DataFrame) -> DataFrame:
    """Edges (src, dst) with the same components, at most one per node in each partition.

    Edges are taken in as they come, so neither they nor a dense graph have to
    fit in memory or be stored.
    """
    def rows(batches):
        src, dst, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0
        for batch in batches:
            waiting.append([batch.column(i).to_numpy() for i in range(2)])
            size += batch.num_rows
            if size >= max(_EDGES_AT_ONCE, len(src)):
                src, dst = _component_links(*map(np.concatenate, zip((src, dst), *waiting)))
                waiting, size = [], 0
        src, dst = _component_links(*map(np.concatenate, zip((src, dst), *waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return edges.select("src", "dst").mapInArrow(rows, "src long, dst long")


def copresence_groups(voice_users: DataFrame, min_ticks: int = DEFAULT_MIN_TICKS) -> DataFrame:
    """Friend groups: connected components of the copresence pair graph."""
    pairs = copresence_pairs(voice_users, min_ticks).select(
        F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
    labels = connected_components(stored(fewer_edges(pairs), "friend-links"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("group_id"), "group_size")


def day_members(user_guild: DataFrame, day: _dt.date | str | Column) -> DataFrame:
    """Distinct (server, user) with a roster row dated ``day``."""
    return (on_dates(user_guild, _date(day), _date(day))
            .select("server_id", "user_id").distinct())


def server_overlap_matrix(user_guild: DataFrame, day: _dt.date | str | Column) -> DataFrame:
    """Shared members and Jaccard index for every pair of servers sharing one."""
    m = day_members(user_guild, day)
    a = m.select(F.col("server_id").alias("server_a"), "user_id")
    b = m.select(F.col("server_id").alias("server_b"), "user_id")
    shared = (a.join(b, "user_id").filter(F.col("server_a") < F.col("server_b"))
              .groupBy("server_a", "server_b").agg(F.count("*").alias("shared")))
    sizes = m.groupBy("server_id").agg(F.count("*").alias("n"))
    return (
        shared.join(sizes.select(F.col("server_id").alias("server_a"), F.col("n").alias("members_a")),
                    "server_a")
        .join(sizes.select(F.col("server_id").alias("server_b"), F.col("n").alias("members_b")),
              "server_b")
        .select("server_a", "server_b", "shared", "members_a", "members_b",
                (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared")))
                .alias("jaccard"))
    )


def server_overlap_matrix_sql(day: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT server_id, user_id FROM user_guild WHERE CAST(datetime AS DATE) = {day}),
n AS (SELECT server_id, count(*) AS n FROM m GROUP BY 1),
s AS (
    SELECT a.server_id AS server_a, b.server_id AS server_b, count(*) AS shared
    FROM m a JOIN m b ON a.user_id = b.user_id AND a.server_id < b.server_id GROUP BY 1, 2
)
SELECT s.server_a, s.server_b, s.shared, na.n AS members_a, nb.n AS members_b,
       s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.server_id = s.server_a JOIN n nb ON nb.server_id = s.server_b
"""


def server_communities(user_guild: DataFrame, day: _dt.date | str | Column,
                       min_shared: int = 5) -> DataFrame:
    """Servers grouped by substantial shared membership on one roster date."""
    links = server_overlap_matrix(user_guild, day).filter(F.col("shared") >= F.lit(min_shared))
    nodes = day_members(user_guild, day).select(F.col("server_id").alias("id")).distinct()
    labels = connected_components(
        links.select(F.col("server_a").alias("src"), F.col("server_b").alias("dst")), nodes)
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("server_id"), F.col("label").alias("community_id"), "community_size")


def approx_server_similarity(user_guild: DataFrame, day: _dt.date | str | Column,
                             threshold: float = 0.2, num_hashes: int = 128) -> DataFrame:
    """Server pairs with similar member sets, found by MinHash candidates.

    Each server gets ``num_hashes`` MinHash values (seeded xxhash64 of the
    user id, one ``min`` per hash in a single aggregation). Two servers become
    candidates when any MinHash value agrees, which a pair of Jaccard J
    fails to do with probability (1 - J)^num_hashes (below 1e-15 at
    J = 0.25 with the default). Only candidates get an exact Jaccard, so
    no pair of unrelated servers is ever compared.
    """
    m = day_members(user_guild, day)
    mins = [F.min(F.xxhash64(F.lit(i), F.col("user_id"))) for i in range(num_hashes)]
    sig = (
        m.groupBy("server_id").agg(F.array(*mins).alias("sig"))
        .select("server_id", F.posexplode("sig").alias("i", "h"))
    )
    a = sig.select(F.col("server_id").alias("server_a"), "i", "h")
    b = sig.select(F.col("server_id").alias("server_b"), "i", "h")
    candidates = (a.join(b, ["i", "h"]).filter(F.col("server_a") < F.col("server_b"))
                  .select("server_a", "server_b").distinct())
    ma = m.select(F.col("server_id").alias("server_a"), "user_id")
    mb = m.select(F.col("server_id").alias("server_b"), "user_id")
    shared = (
        candidates.join(ma, "server_a").join(mb, ["server_b", "user_id"])
        .groupBy("server_a", "server_b").agg(F.count("*").alias("shared"))
    )
    sizes = m.groupBy("server_id").agg(F.count("*").alias("n"))
    return (
        shared.join(sizes.select(F.col("server_id").alias("server_a"), F.col("n").alias("na")), "server_a")
        .join(sizes.select(F.col("server_id").alias("server_b"), F.col("n").alias("nb")), "server_b")
        .select("server_a", "server_b",
                (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard_estimate"))
        .filter(F.col("jaccard_estimate") >= F.lit(threshold))
    )
