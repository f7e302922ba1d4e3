"""Pair and component queries against brute force on small made-up data."""

import datetime as dt
import itertools
import random
import re

from guildlens.operators import graph
from guildlens.tables import USER_GUILD, VOICE_USERS

T = dt.datetime(2024, 1, 1)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _voice(seed=3, users=40, ticks=30, channels=4):
    rnd = random.Random(seed)
    rows = []
    for t in range(ticks):
        ts = T + dt.timedelta(minutes=30 * t)
        for u in range(users):
            if rnd.random() < 0.3:
                ch = rnd.randrange(channels)
                rows.append((ts, u, 1, f"c{ch}", 100 + ch))
    return rows + rows[:20]  # repeated rows count once


def _brute_pairs(rows, min_ticks):
    at = {}
    for ts, u, _, _, ch in set(rows):
        at.setdefault((ts, ch), set()).add(u)
    together = {}
    for (ts, ch), us in at.items():
        for a, b in itertools.combinations(sorted(us), 2):
            together.setdefault((a, b), []).append((ts, ch))
    return {p: v for p, v in together.items() if len({t for t, _ in v}) >= min_ticks}


def test_copresence_pairs_and_groups(spark):
    rows = _voice()
    vu = spark.createDataFrame(rows, VOICE_USERS)
    want = _brute_pairs(rows, 8)
    got = {(r.user_a, r.user_b): r for r in graph.copresence_pairs(vu, 8).collect()}
    assert set(got) == set(want)
    for p, v in want.items():
        assert got[p].ticks_together == len({t for t, _ in v})
        assert got[p].channels == len({c for _, c in v})
        assert got[p].first_together == min(t for t, _ in v)
    groups = {r.user_id: (r.group_id, r.group_size) for r in graph.copresence_groups(vu, 8).collect()}
    nodes = {u for p in want for u in p}
    assert groups == _components(nodes, want)


def test_connected_components_long_chain(spark):
    # a path is the slow case for label propagation; pointer jumping keeps it short
    n = 200
    order = list(range(n))
    random.Random(5).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)] + [(1000, 1001)]
    df = spark.createDataFrame(edges, "src long, dst long")
    nodes = spark.createDataFrame([(5000,)], "id long")
    got = {r.id: r.label for r in graph.connected_components(df, nodes).collect()}
    assert got == {**{i: 0 for i in range(n)}, 1000: 1000, 1001: 1000, 5000: 5000}


def test_server_communities(spark):
    day = dt.datetime(2024, 2, 1, 3)
    rows = []
    for u in range(10):
        rows.append((day, u, 1, "u", None, None, "r", None, None, None, None))
        rows.append((day, u, 2, "u", None, None, "r", None, None, None, None))
    for u in range(3):
        rows.append((day, u, 3, "u", None, None, "r", None, None, None, None))
    rows.append((day, 50, 4, "u", None, None, "r", None, None, None, None))
    ug = spark.createDataFrame(rows, USER_GUILD)
    got = {r.server_id: (r.community_id, r.community_size)
           for r in graph.server_communities(ug, "2024-02-01", 5).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1)}
    m = {(r.server_a, r.server_b): r for r in graph.server_overlap_matrix(ug, "2024-02-01").collect()}
    assert m[(1, 2)].shared == 10 and m[(1, 2)].jaccard == 1.0
    assert m[(1, 3)].shared == 3 and abs(m[(1, 3)].jaccard - 0.3) < 1e-12


def test_copresence_counts_a_tick_once_across_channels(spark):
    # made-up rows: users 1 and 2 appear in two channels at the same tick
    t1, t2, t3 = (T + dt.timedelta(minutes=30 * i) for i in range(3))
    rows = [(t1, 1, 1, "a", 10), (t1, 2, 1, "a", 10), (t1, 1, 1, "b", 11), (t1, 2, 1, "b", 11),
            (t2, 1, 1, "a", 10), (t2, 2, 1, "a", 10), (t3, 1, 1, "b", 11), (t3, 2, 1, "b", 11)]
    vu = spark.createDataFrame(rows, VOICE_USERS)
    got = graph.copresence_pairs(vu, 1).collect()
    assert [(r.user_a, r.user_b, r.ticks_together, r.channels) for r in got] == [(1, 2, 3, 2)]
    assert graph.copresence_pairs(vu, 4).count() == 0


def test_long_chain_in_alternating_order_is_one_component(spark):
    n = 1000
    order = [x for i in range(n // 2) for x in (i + 1, n - i)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(5000,), (7,)], "id long")
    got = {r["id"]: r["label"] for r in graph.connected_components(edges, nodes).collect()}
    assert got == {**{i: 1 for i in order}, 5000: 5000}


def test_pairs_of_a_crowded_channel_are_counted_where_they_are_made(spark):
    # made-up rows: a hundred users in one channel, some of them in a second one at the same ticks
    rnd = random.Random(9)
    rows = [(T + dt.timedelta(minutes=30 * t), u, 1, f"c{ch}", ch)
            for t in range(6) for u in range(100) for ch in (10, 11) if rnd.random() < (0.7 if ch == 10 else 0.2)]
    pairs = graph.copresence_pairs(spark.createDataFrame(rows, VOICE_USERS), 3)
    got = {(r.user_a, r.user_b): tuple(r)[2:] for r in pairs.collect()}
    assert got == {p: (len({t for t, _ in v}), len({c for _, c in v}), min(v)[0], max(v)[0])
                   for p, v in _brute_pairs(rows, 3).items()}
    last_shuffle = re.search(r"hashpartitioning\((\w+)", pairs._jdf.queryExecution().executedPlan().toString())
    assert last_shuffle.group(1) == "cell"


def test_dense_graphs_keep_their_components_with_few_edges(spark):
    rnd = random.Random(2)
    edges = [(a, b) for g in range(3) for a in range(g * 50, g * 50 + 50) for b in range(a + 1, g * 50 + 50) if rnd.random() < 0.5]
    rnd.shuffle(edges)
    fewer = [tuple(r) for r in graph.fewer_edges(spark.createDataFrame(edges, "src long, dst long").repartition(4)).collect()]
    nodes = {n for e in edges for n in e}
    assert len(fewer) <= 4 * len(nodes) < len(edges)
    assert _components(nodes, fewer) == _components(nodes, edges)
