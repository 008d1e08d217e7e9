"""Reports without SQL statements: checked against exact results."""

import math
import random
from collections import defaultdict

from datadir import data_root
from pyspark.sql import functions as F

from listenlake import jobs
from listenlake.operators import reports

FACT_SCHEMA = ("user_dim_id bigint, track_dim_id bigint, play_duration_ms bigint, "
               "play_start_date_dim_id int")


def made_up_facts(spark):
    rnd = random.Random(11)
    rows = []
    for track in range(1, 31):
        n = rnd.choice([1, 2, 3, 7, 50, 400, 3000])
        for _ in range(n):
            rows.append((rnd.choice([None] + list(range(1, 2000))), track,
                         rnd.choice([None, 0, rnd.randint(1, 10 ** 6), rnd.randint(1, 10 ** 6)]),
                         rnd.choice([20240301, 20240302])))
    rows.append((None, 99, 5, 20240301))  # a group whose listeners are all unknown
    return spark.createDataFrame(rows, FACT_SCHEMA), rows


def test_approx_listeners_within_a_tenth(spark):
    df, rows = made_up_facts(spark)
    exact = defaultdict(set)
    plays = defaultdict(int)
    for u, t, _, d in rows:
        plays[(t, d)] += 1
        if u is not None:
            exact[(t, d)].add(u)
    got = {(r.track_dim_id, r.play_start_date_dim_id): r
           for r in reports.approx_track_daily_listeners(df).collect()}
    assert set(got) == set(plays)
    for key, r in got.items():
        true = len(exact[key])
        assert r.play_count == plays[key]
        assert abs(r.approx_listeners - true) <= max(1, true / 10)


def test_approx_quantiles_within_rank_error(spark):
    df, rows = made_up_facts(spark)
    per_track = defaultdict(list)
    for _, t, ms, _ in rows:
        if ms is not None:
            per_track[t].append(ms)
    got = {r.track_dim_id: r for r in reports.approx_play_duration_quantiles(df).collect()}
    assert set(got) == set(per_track)
    for t, values in per_track.items():
        values.sort()
        n = len(values)
        assert got[t].play_count == n
        for q, est in ((0.5, got[t].p50_ms), (0.95, got[t].p95_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "the estimate is one of the durations"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_year_in_review_agrees_with_totals(spark):
    tables = f"{data_root()}/sf0.01"
    review = jobs.year_in_review(spark, tables)
    totals = jobs.user_listening_totals(spark, tables).select(
        "user_dim_id", "year", F.col("play_count").alias("t_plays"),
        F.col("total_play_ms").alias("t_ms"), F.col("distinct_tracks").alias("t_tracks"))
    joined = review.join(totals, ["user_dim_id", "year"], "full_outer")
    assert joined.where(F.col("play_count").isNull() | F.col("t_plays").isNull()).count() == 0
    assert joined.where((F.col("play_count") != F.col("t_plays")) | (F.col("total_play_ms") != F.col("t_ms"))
                        | (F.col("distinct_tracks") != F.col("t_tracks"))).count() == 0
    first = jobs.top_tracks_per_user(spark, tables).where("rank = 1").select(
        "user_dim_id", F.col("track_dim_id").alias("top_track_dim_id"))
    top = review.where(F.col("top_track_dim_id").isNotNull()).select("user_dim_id", "top_track_dim_id")
    # one calendar year in the data: the year's favourite is the overall favourite
    assert top.exceptAll(first).count() == 0 and first.exceptAll(top).count() == 0
