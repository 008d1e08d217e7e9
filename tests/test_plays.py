"""Play pairing rules on small sequences, including copies, NULLs and busy pairs."""

import datetime as dt

from events import T0, at, events_df
from pyspark.sql import functions as F

from listenlake.operators import plays

U = "a" * 22
TR = "trackA"


def durations(spark, seq, user=U, track=TR, bucket=None):
    rows = [(f"e{i:03d}", t, n, user, track) for i, (n, t) in enumerate(seq)]
    df = events_df(spark, rows)
    kwargs = {"bucket_micros": bucket} if bucket else {}
    out = plays.play_durations(df, **kwargs).collect()
    return sorted(((r.play_start_ts, r.play_duration_ms) for r in out),
                  key=lambda x: (x[0] is not None, x[0] or dt.datetime.min))


def test_pairing_rules(spark):
    assert durations(spark, [("play", 0), ("stop", 30), ("play", 100), ("stop", 160)]) == [
        (at(0), 30000), (at(100), 60000)]
    assert durations(spark, [("play", 0)]) == [(at(0), 0)]
    assert durations(spark, [("stop", 10)]) == [(None, None)]
    assert durations(spark, [("play", 0), ("play", 20), ("stop", 50)]) == [
        (at(0), 0), (at(20), 30000)]
    assert durations(spark, [("play", 0), ("stop", 10), ("stop", 25)]) == [
        (at(0), 10000), (at(10), 15000)]
    assert durations(spark, [("play", 0), ("pause", 10), ("stop", 40)]) == [
        (at(0), 0), (at(10), 30000)]


def test_names_compare_exactly(spark):
    assert durations(spark, [("PLAY", 0), ("stop", 10)]) == [(None, 0), (at(0), 10000)]
    assert durations(spark, [("play", 0), ("stop ", 10)]) == [(at(0), 0)]


def test_milliseconds_are_floored_per_time(spark):
    base = dt.datetime(2024, 3, 10, 0, 0, 0)
    seq = [("play", base + dt.timedelta(microseconds=900)),
           ("stop", base + dt.timedelta(microseconds=1100))]
    assert durations(spark, seq)[0][1] == 1


def test_midnight_play_pairs_across_days(spark):
    day = dt.datetime(2024, 3, 10, 23, 59, 50)
    seq = [("play", day), ("stop", day + dt.timedelta(seconds=30))]
    assert durations(spark, seq) == [(day, 30000)]


def test_copies_count_as_rows(spark):
    rows = [("p1", 0, "play", U, TR), ("s1", 30, "stop", U, TR), ("s1", 30, "stop", U, TR)]
    out = sorted((r.play_start_ts, r.play_duration_ms)
                 for r in plays.play_durations(events_df(spark, rows)).collect())
    # the second copy of the stop sees the first copy: a new 0 ms play at the stop's time
    assert out == [(at(0), 30000), (at(30), 0)]
    marks = plays.play_marks(events_df(spark, rows)).collect()
    assert len(marks) == 3
    stops = sorted((r.prev_event_ts, r.play_duration_ms) for r in marks if r.event_name == "stop")
    assert stops == [(at(0), 30000), (at(30), 0)]


def test_null_times_and_keys(spark):
    rows = [("n1", None, "stop", U, TR), ("p1", 0, "play", U, TR), ("s1", 20, "stop", U, TR),
            ("x1", 0, "play", None, TR), ("x2", 5, "stop", None, TR),
            ("y1", 0, "play", U, None), ("y2", 7, "stop", U, None)]
    out = {(r.user_id, r.track_id, r.play_start_ts): r.play_duration_ms
           for r in plays.play_durations(events_df(spark, rows)).collect()}
    assert out == {(U, TR, None): None, (U, TR, at(0)): 20000,
                   (None, TR, at(0)): 5000, (U, None, at(0)): 7000}
    orphans = [r.event_id for r in plays.orphan_stops(events_df(spark, rows)).collect()]
    assert orphans == ["n1"]


def test_pairs_never_interact(spark):
    rows = [("a1", 0, "play", U, "t1"), ("b1", 5, "play", U, "t2"), ("a2", 10, "stop", U, "t1"),
            ("b2", 20, "stop", U, "t2")]
    out = sorted((r.track_id, r.play_duration_ms)
                 for r in plays.play_durations(events_df(spark, rows)).collect())
    assert out == [("t1", 10000), ("t2", 15000)]


def brute_force(rows):
    """Pair events by sorting each pair's rows in plain Python."""
    from collections import defaultdict

    groups = defaultdict(list)
    for r in rows:
        groups[(r[3], r[4])].append(r)
    sums = {}
    for key, evs in groups.items():
        evs.sort(key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[0]))
        prev = None
        for r in evs:
            ts = r[1]
            start = ts if r[2] == "play" else prev
            if r[2] == "stop":
                ms = None if (ts is None or prev is None) else (
                    (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
                    - (prev - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))
            else:
                ms = 0
            k = key + (start,)
            if k not in sums:
                sums[k] = None
            if ms is not None:
                sums[k] = (sums[k] or 0) + ms
            prev = ts
    return sums


def test_busy_pair_over_many_buckets_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows, t = [], T0
    for i in range(600):
        t = t + dt.timedelta(seconds=rnd.randint(1, 3600))
        name = rnd.choice(["play", "stop", "stop", "pause", "PLAY"])
        track = "hot" if i % 5 else "cold"
        rows.append((f"e{i:04d}", t, name, U, track))
        if i % 37 == 0:
            rows.append((f"e{i:04d}", t, name, U, track))
    df = events_df(spark, rows).repartition(7)
    for bucket in (3_600_000_000, 86_400_000_000, 7 * 86_400_000_000):
        got = {(r.user_id, r.track_id, r.play_start_ts): r.play_duration_ms
               for r in plays.play_durations(df, bucket_micros=bucket).collect()}
        assert got == brute_force(rows)


def test_scope_pairs_each_day_alone(spark):
    day = dt.datetime(2024, 3, 10, 23, 59, 50)
    rows = [("p", day, "play", U, TR), ("s", day + dt.timedelta(seconds=30), "stop", U, TR)]
    df = events_df(spark, rows).withColumn("lake_date", F.to_date("event_ts"))
    out = sorted(((r.lake_date, r.play_start_ts, r.play_duration_ms)
                  for r in plays.play_durations(df, scope=["lake_date"]).collect()),
                 key=lambda x: x[0])
    assert out == [(dt.date(2024, 3, 10), day, 0), (dt.date(2024, 3, 11), None, None)]
