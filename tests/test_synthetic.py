"""Synthetic ids, profiles, tracklists and clickstreams: invariants and repeatability."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listenlake.operators import synthetic
from listenlake.plans import daily

START = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)


def users(spark, n, pool=None):
    return spark.range(n).select(
        F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"),
        (F.array(*[F.lit(t) for t in pool]) if pool is not None
         else F.lit(None).cast("array<string>")).alias("track_ids"))


def by_user(rows):
    out = {}
    for r in rows:
        out.setdefault(r.user_id, []).append(r)
    for evs in out.values():
        evs.sort(key=lambda r: r.event_ts)
    return out


def test_clickstream_invariants(spark):
    pool = [f"t{i:02d}" for i in range(20)]
    df = synthetic.synthetic_clickstream(users(spark, 40, pool), START,
                                         START + dt.timedelta(hours=6), cap=11, seed=5)
    rows = df.collect()
    assert len({r.event_id for r in rows}) == len(rows)
    for uid, evs in by_user(rows).items():
        assert len(evs) <= 10
        assert [e.event_name for e in evs] == ["play", "stop"] * (len(evs) // 2) + (
            ["play"] if len(evs) % 2 else [])
        for a, b in zip(evs[::2], evs[1::2]):
            assert a.track_id == b.track_id
        assert len({e.ipv4 for e in evs}) == 1 and len({e.user_agent for e in evs}) == 1
        assert all(START.replace(tzinfo=None) <= e.event_ts <= (START + dt.timedelta(hours=6))
                   .replace(tzinfo=None) for e in evs)
        assert all(e.track_id in pool for e in evs)
        assert all(len(e.event_id) == 64 and all(c in "0123456789abcdef" for c in e.event_id)
                   for e in evs)
    again = synthetic.synthetic_clickstream(users(spark, 40, pool).repartition(3), START,
                                            START + dt.timedelta(hours=6), cap=11, seed=5)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_clickstream_clock_gaps(spark):
    df = synthetic.synthetic_clickstream(users(spark, 30), START, START + dt.timedelta(days=1),
                                         cap=None, seed=2)
    for evs in by_user(df.collect()).values():
        assert evs, "a full day gives every user events"
        for a, b in zip(evs, evs[1:]):
            gap = (b.event_ts - a.event_ts).total_seconds()
            if a.event_name == "play":
                assert gap >= 10
            else:
                assert gap >= 60
            assert gap <= (150 if a.event_name == "play" else 600) + 600
        ids = {e.track_id for e in evs}
        assert all(len(t) == 22 and all(c in "0123456789abcdef" for c in t) for t in ids)


def test_clickstream_bounds_and_errors(spark):
    u = users(spark, 5)
    assert synthetic.synthetic_clickstream(u, START, START, cap=10).count() == 0
    assert synthetic.synthetic_clickstream(users(spark, 5, ["a"] * 3), START, START + dt.timedelta(days=1),
                                           cap=2).count() == 10
    for bad in [dict(cap=1), dict(cap=0)]:
        with pytest.raises(ValueError):
            synthetic.synthetic_clickstream(u, START, START + dt.timedelta(hours=1), **bad)
    with pytest.raises(ValueError):
        synthetic.synthetic_clickstream(u, START + dt.timedelta(hours=1), START)
    for text in ["2024-03-32T00:00:00", "2024-13-01T00:00:00"]:
        with pytest.raises(ValueError):
            synthetic.synthetic_clickstream(u, text, "2024-04-01T00:00:00")
    nulls = spark.createDataFrame([(None, None), (None, None)], "user_id string, track_ids array<string>")
    nulls = nulls.withColumn("k", F.monotonically_increasing_id().cast("string"))
    ev = synthetic.synthetic_clickstream(nulls, START, START + dt.timedelta(hours=1), key="k").collect()
    assert ev and all(len(e.user_id) == 22 for e in ev)


def test_tracklists(spark):
    pool = [f"t{i}" for i in range(20)]
    lists = synthetic.user_tracklists(users(spark, 200, pool), 10, 15, seed=1).collect()
    for r in lists:
        assert 10 <= len(r.track_ids) <= 15 and len(set(r.track_ids)) == len(r.track_ids)
        assert set(r.track_ids) <= set(pool)
    exact = synthetic.user_tracklists(users(spark, 5, pool), 2, 2).collect()
    assert all(len(r.track_ids) == 2 for r in exact)
    zero = synthetic.user_tracklists(users(spark, 5, pool), 0, 0).collect()
    assert all(r.track_ids == [] for r in zero)
    invented = synthetic.user_tracklists(users(spark, 50), 5, 30).collect()
    assert all(5 <= len(r.track_ids) <= 30 for r in invented)
    for lo, hi in [(3, 2), (5, 3), (-5, 0), (-5, 2), (-5, -2)]:
        with pytest.raises(ValueError):
            synthetic.user_tracklists(users(spark, 5, pool), lo, hi)
    with pytest.raises(Exception):
        synthetic.user_tracklists(users(spark, 5, pool), 25, 30).collect()


def test_ids_distinct_and_clear_of_taken(spark):
    taken = spark.createDataFrame([("ABC",)], "taken_id string")
    a = synthetic.synthetic_ids(spark, 5000, "user", 9, taken).collect()
    t = synthetic.synthetic_ids(spark, 5000, "track", 9, taken).collect()
    ids = [r.id for r in a]
    assert len(set(ids)) == 5000 and not set(ids) & {r.id for r in t}
    assert all(len(i) == 22 and i == i.lower() for i in ids)
    # an id that is already taken (compared case-insensitively) is replaced
    first = a[0].id if a[0].n == 1 else [r.id for r in a if r.n == 1][0]
    taken2 = spark.createDataFrame([(first.upper(),)], "taken_id string")
    b = {r.n: r.id for r in synthetic.synthetic_ids(spark, 10, "user", 9, taken2).collect()}
    assert b[1] != first and len(set(b.values())) == 10


def test_profiles_shape(spark):
    prof = synthetic.synthetic_profiles(spark, 500, seed=4).collect()
    assert len(prof) == 500 and len({p.user_id for p in prof}) == 500
    for p in prof:
        assert all(v is not None for v in p)
        assert p.sex in ("M", "F") and p.mail.count("@") == 1
        left, right = p.mail.split("@")
        assert left and right and p.name
        assert dt.date(1924, 1, 1) <= p.birthdate <= dt.date(2024, 1, 1)


def test_ids_are_drawn_again_as_often_as_needed(spark):
    taken, last = None, None
    for _ in range(5):  # each time, all ids drawn so far are taken
        ids = [row.id for row in synthetic.synthetic_ids(spark, 5, "user", 3, taken).orderBy("n").collect()]
        assert len(set(ids)) == 5 and ids != last
        rows = spark.createDataFrame([(id_.upper(),) for id_ in ids], "taken_id string")
        taken, last = rows if taken is None else taken.unionByName(rows), ids
    assert not set(ids) & {row.taken_id.lower() for row in taken.collect()[:-5]}


def test_a_listener_in_several_rows_has_one_stream(spark):
    rows = [(1, "a", ["x", "y"]), (2, "a", ["x", "y"]), (3, None, ["x"]), (4, None, ["x"]), (5, "b", None)]
    users = spark.createDataFrame(rows, "user_dim_id bigint, user_id string, track_ids array<string>")
    for key, streams in (("user_dim_id", 4), (None, 3)):
        events = synthetic.synthetic_clickstream(users, "2024-03-01", "2024-03-02", cap=10, seed=1, key=key).collect()
        assert len(events) == 10 * streams == len({row.event_id for row in events})
        assert len({row.user_id for row in events}) == streams == len({(row.user_id, row.ipv4) for row in events})


def test_generated_day_and_invented_tracks(spark):
    rows = [(at, f"{at // 2:022x}", ["x", "y", "z"]) for at in range(400)]
    users = spark.createDataFrame(rows, "user_dim_id bigint, user_id string, track_ids array<string>")
    events = daily.day_events(users, "2024-03-05", seed=2).collect()
    per_user = Counter(row.user_id for row in events)
    assert 5 <= len(per_user) <= 40 and max(per_user.values()) <= 100
    assert len({row.event_id for row in events}) == len(events) and {row.track_id for row in events} <= {"x", "y", "z"}
    assert len({(row.user_id, row.ipv4, row.user_agent) for row in events}) == len(per_user)
    assert sorted(events) == sorted(daily.day_events(users.repartition(7), "2024-03-05", seed=2).collect())
    ids = users.select("user_id", F.lit(None).cast("array<string>").alias("track_ids"))
    invented = synthetic.synthetic_clickstream(ids.where("user_dim_id < 6"), "2024-03-01", "2024-03-02", seed=1).collect()
    assert len({row.user_id for row in invented}) == 3 and all(len(row.track_id) == 22 for row in invented)
