"""Listening sessions against a plain-Python split of each listener's timeline."""

import datetime as dt
import random

from listenlake.operators.sessions import listening_sessions

SCHEMA = "user_id string, track_id string, play_start_ts timestamp, play_duration_ms bigint"
EPOCH = dt.datetime(1970, 1, 1)


def brute_force(rows, gap_minutes=30):
    by_user = {}
    for u, t, s, d in rows:
        if s is not None:
            by_user.setdefault(u, []).append((s, t is not None, t or "", t, d))
    out = {}
    for u, plays in by_user.items():
        plays.sort(key=lambda p: (p[0], p[1], p[2]))
        prev_end, start = None, None
        for s, _, _, t, d in plays:
            end = s + dt.timedelta(milliseconds=d or 0)
            if prev_end is None or s - prev_end > dt.timedelta(minutes=gap_minutes):
                start = s
            key = (u, start)
            acc = out.setdefault(key, [end, 0, set(), None])
            acc[0] = max(acc[0], end)
            acc[1] += 1
            if t is not None:
                acc[2].add(t)
            if d is not None:
                acc[3] = (acc[3] or 0) + d
            prev_end = end
    return {k: (v[0], v[1], len(v[2]), v[3]) for k, v in out.items()}


def test_sessions_match_brute_force_across_buckets(spark):
    rnd = random.Random(3)
    rows, t = [], dt.datetime(2024, 3, 1)
    for i in range(1500):
        t += dt.timedelta(seconds=rnd.choice([30, 200, 900, 1700, 1900, 4000, 90000]))
        user = "busy" if i % 4 else rnd.choice(["quiet", None])
        track = rnd.choice(["t1", "t2", "t3", None])
        rows.append((user, track, t, rnd.choice([None, 0, rnd.randint(1000, 2_000_000)])))
    rows.append(("busy", "t1", None, 5))  # a play with no start belongs to no session
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = brute_force(rows)
    for bucket in (3_600_000_000, 86_400_000_000):
        got = {(r.user_id, r.session_start_ts): (r.session_end_ts, r.plays, r.distinct_tracks,
                                                 r.total_play_ms)
               for r in listening_sessions(df, bucket_micros=bucket).collect()}
        assert got == expected
