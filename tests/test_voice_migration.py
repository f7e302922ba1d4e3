"""Week-over-week main voice server moves on small made-up rows."""

import datetime as dt

from guildlens.operators import voice
from guildlens.tables import VOICE_USERS

W1 = dt.datetime(2024, 1, 1)  # a Monday
W2 = W1 + dt.timedelta(days=7)
W3 = W1 + dt.timedelta(days=14)


def _ticks(start, n, user, server):
    return [(start + dt.timedelta(minutes=30 * i), user, server, "v", server * 10) for i in range(n)]


def test_moves_ties_gaps_and_odd_rows(spark):
    rows = (
        # user 1: mostly server 10, then mostly 11
        _ticks(W1, 3, 1, 10) + _ticks(W1 + dt.timedelta(days=1), 1, 1, 11)
        + _ticks(W2, 1, 1, 10) + _ticks(W2 + dt.timedelta(days=1), 2, 1, 11)
        # user 2: server 11, then a tie between 10 and 11 goes to 10
        + _ticks(W1, 2, 2, 11) + _ticks(W2, 2, 2, 10) + _ticks(W2 + dt.timedelta(days=2), 2, 2, 11)
        # user 3: absent in the middle week, so no consecutive pair
        + _ticks(W1, 2, 3, 10) + _ticks(W3, 2, 3, 11)
        # user 4: stays on server 10; a repeated row counts once
        + _ticks(W1, 2, 4, 10) + _ticks(W2, 2, 4, 10) + _ticks(W2, 1, 4, 10)
        # rows without a user, server or time are ignored
        + [(W2, None, 12, "v", 120), (W2, 4, None, "v", None), (None, 4, 12, "v", 120)]
        + _ticks(W2 + dt.timedelta(hours=5), 1, 4, 12)
    )
    got = sorted(tuple(r) for r in voice.voice_user_migration(spark.createDataFrame(rows, VOICE_USERS)).collect())
    assert got == [
        (1, dt.date(2024, 1, 8), 10, 11, 3, 1, 1, 2),
        (2, dt.date(2024, 1, 8), 11, 10, 2, 2, 0, 2),
    ]


def test_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        t = W1 + dt.timedelta(minutes=30 * rnd.randrange(48 * 21))
        s = rnd.choice([1, 2, 3])
        rows.append((t, rnd.randrange(12), s, "v", s))
    got = sorted(tuple(r) for r in voice.voice_user_migration(spark.createDataFrame(rows, VOICE_USERS)).collect())

    per = {}
    for t, u, s, _, _ in set(rows):
        wk = (t - dt.timedelta(days=t.weekday())).date()
        per.setdefault((u, wk), {}).setdefault(s, set()).add(t)
    counts = {k: {s: len(v) for s, v in d.items()} for k, d in per.items()}
    main = {k: min(d, key=lambda s: (-d[s], s)) for k, d in counts.items()}
    want = []
    for (u, wk), to in main.items():
        before = (u, wk - dt.timedelta(days=7))
        if before in main and main[before] != to:
            fr = main[before]
            want.append((u, wk, fr, to, counts[before][fr], counts[(u, wk)].get(fr, 0),
                         counts[before].get(to, 0), counts[(u, wk)][to]))
    assert got == sorted(want) and want
