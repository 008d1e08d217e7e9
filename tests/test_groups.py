"""Ranks, nearest rows, overlaps and recommendations with small buckets, so that groups span several tasks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from listenlake.operators import asof, overlaps, ranks, recommendations


def test_ranks_of_a_large_group_with_ties(spark):
    rng = random.Random(1)
    rows = [("all", rng.choice([None, *range(40)]), at) for at in range(900)] + [(None, 3, 0), ("few", 5, 1), ("few", 5, 2), ("few", 4, 3)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = ranks.rank_in_groups(spark.createDataFrame(rows, "g string, v int, n int"), ["g"], "v", "place")
    found = ranked.withColumn("part", F.spark_partition_id()).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(rows) and len({row.part for row in found if row.g == "all"}) > 1
    for row in found:
        own = -1 if row.v is None else row.v
        assert row.place == 1 + sum(g == row.g and (-1 if v is None else v) > own for g, v, _ in rows)


def test_nearest_rows_across_buckets(spark):
    rng = random.Random(2)

    def moment():
        return rng.choice([None, *[dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randint(0, 60)) for _ in range(9)]])

    rows = [(at, rng.choice("abc"), moment()) for at in range(80)] + [(99, None, dt.datetime(2024, 3, 2))]
    others = [(at, rng.choice(["a", "b", None]), moment()) for at in range(60)]
    left = spark.createDataFrame(rows, "id int, k string, t timestamp")
    right = spark.createDataFrame(others, "n int, k string, t timestamp")
    for later in (False, True):
        found = asof.nearest_row(left, right, "k", "t", "n", later, "near", bucket_micros=6 * 3_600_000_000).collect()
        assert len(found) == len(rows)
        for row in found:
            fits = [(t, n) for n, k, t in others if k is not None and k == row.k and t and row.t and (t >= row.t if later else t < row.t)]
            assert (row.near and row.near.n) == ((min if later else max)(fits)[1] if fits else None)


def test_overlaps_across_buckets(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    plays = [(rng.choice("ab"), start + dt.timedelta(seconds=rng.randint(0, 900)), rng.choice([0, 5, 20, 300]) * 1000) for _ in range(60)]
    plays += [("c", start, 5000), ("c", start + dt.timedelta(seconds=5), 5000), (None, start, 9000), ("d", None, 9000), ("d", start, None)]
    df = spark.createDataFrame(plays, "user_id string, play_start_ts timestamp, play_duration_ms bigint")
    found = {row.user_id: row for row in overlaps.shared_accounts(df, bucket_ms=30_000).collect()}
    assert set(found) == {"a", "b"}
    for user, row in found.items():
        own = [((t - start).total_seconds(), (t - start).total_seconds() + ms / 1000) for u, t, ms in plays if u == user and ms]
        running = [sum(s <= at < e for s, e in own) for at in range(1300)]
        assert (row.plays, row.max_at_once, row.shared_ms) == (len(own), max(running), 1000 * sum(n > 1 for n in running))
        assert row.peak_ts == start + dt.timedelta(seconds=running.index(max(running)))
        assert row.overlapping_plays == sum(any(running[at] > 1 for at in range(int(s), int(e))) for s, e in own)


def test_recommendations_do_not_depend_on_who_counts_as_heavy(spark):
    rng = random.Random(4)
    heard = {(f"u{user}", f"t{rng.randint(0, 60):02}") for user in range(30) for _ in range(rng.choice([1, 3, 8, 90]))}
    df = spark.createDataFrame(sorted(heard), "user_id string, track_id string")
    results = [sorted(map(tuple, recommendations.track_recommendations(df, heavy=heavy).collect())) for heavy in (100, 6, 0)]
    assert results[0] == results[1] == results[2] and results[0]


def shuffled_bytes(plan):
    """Bytes that the exchanges of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    children = plan.children()
    written = plan.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
    return written + sum(map(shuffled_bytes, inner + [children.apply(at) for at in range(children.size())]))


def test_recommendations_shuffle_few_bytes_for_each_heard_track(spark):
    rng = random.Random(5)
    # Made-up ids as long as delivered ones.
    users, tracks = ([f"{rng.getrandbits(88):022x}" for _ in range(count)] for count in (1500, 1000))
    heard = {(user, tracks[int(len(tracks) * rng.random() ** 3)]) for user in users for _ in range(20)}
    found = recommendations.track_recommendations(spark.createDataFrame(sorted(heard), "user_id string, track_id string"))
    assert len(found.collect()) == 10 * len(users)
    written = shuffled_bytes(found._jdf.queryExecution().executedPlan())
    assert 0 < written < 400 * len(heard), written / len(heard)
