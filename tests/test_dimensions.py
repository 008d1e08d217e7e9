"""Dimensions, gap-free keys, the track pool and daily user draws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listenlake.operators import dimensions
from listenlake.operators.keys import dense_ordered_keys, expand_copies

RAW_SCHEMA = ("row_index bigint, track_id string, artists string, album_name string, "
              "track_name string, duration_ms int, track_genre string")


def test_track_dimension_splits_artists_without_trimming(spark):
    raw = spark.createDataFrame([(0, "t0", "a;;b; c;", "al", "n", 1, "pop"),
                                 (1, "t1", "", "al", "n", 2, "pop"),
                                 (2, "t0", None, "al", "n", 3, "Rock ")], RAW_SCHEMA)
    dim = {r.track_dim_id: r for r in dimensions.track_dimension(raw).collect()}
    assert dim[1].artists == ["a", "", "b", " c", ""]
    assert dim[2].artists == [""]
    assert dim[3].artists is None
    dedup = dimensions.track_dimension_dedup(dimensions.track_dimension(raw)).collect()
    assert sorted((r.track_id, r.track_dim_id) for r in dedup) == [("t0", 1), ("t1", 2)]
    dupes = dimensions.catalogue_duplicates(raw).collect()
    assert [(r.track_id, r.row_count, r.first_row_index, r.genres) for r in dupes] == [
        ("t0", 2, 0, ["Rock ", "pop"])]


def test_calendar_cases(spark):
    cal = {r.full_date: r for r in dimensions.date_dimension(spark, "2017-12-25", "2021-01-02").collect()}
    assert cal[dt.date(2018, 1, 1)].date_dim_id == 20180101
    assert (cal[dt.date(2018, 1, 1)].week_of_year, cal[dt.date(2018, 1, 1)].day_of_week) == (1, 2)
    assert cal[dt.date(2018, 1, 7)].day_of_week == 1
    assert (cal[dt.date(2018, 12, 31)].year, cal[dt.date(2018, 12, 31)].week_of_year) == (2018, 1)
    assert cal[dt.date(2021, 1, 1)].week_of_year == 53
    assert len(cal) == (dt.date(2021, 1, 2) - dt.date(2017, 12, 25)).days + 1
    assert dimensions.date_dimension(spark).count() == 3653
    with pytest.raises(ValueError):
        dimensions.date_dimension(spark, "2020-01-02", "2020-01-01")


def test_calendar_widens_to_events(spark):
    ev = spark.createDataFrame([(dt.datetime(2030, 1, 2, 23, 0),), (None,)], "event_ts timestamp")
    cal = dimensions.date_dimension(spark, "2018-01-01", "2028-01-01", events=ev)
    assert cal.agg(F.max("full_date")).first()[0] == dt.date(2030, 1, 2)


def test_dense_keys_match_sorted_order_with_repeats(spark):
    rows = [(f"n{i % 13}", f"u{i % 29}", None if i % 4 == 0 else f"a{i % 3}") for i in range(400)]
    rows += [("same", "u", "x")] * 50
    df = spark.createDataFrame(rows, "name string, user_id string, address string").repartition(9)
    keyed = dense_ordered_keys(df, ["name", "user_id", "address"], "k").collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    got = sorted(keyed, key=lambda r: r.k)
    assert [(r.name, r.user_id, r.address) for r in got] == expected


def test_expand_copies_spreads_large_counts(spark):
    df = spark.createDataFrame([("big", 10_000), ("one", 1)], "key string, n long")
    out = expand_copies(df, "n", "i", ["key"], chunk=1000)
    counts = {r.key: (r.c, r.lo, r.hi) for r in out.groupBy("key").agg(
        F.count("*").alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi")).collect()}
    assert counts == {"big": (10_000, 0, 9_999), "one": (1, 0, 0)}


def test_user_keys_ignore_input_order(spark):
    rows = [("u1", "x", "Bo", "M", "addr", "m", dt.date(1990, 1, 1)),
            ("u2", "y", "Al", "F", "addr", None, None),
            ("u1", "x", "Bo", "M", "addr", "m", dt.date(1990, 1, 1))]
    schema = ("user_id string, username string, name string, sex string, address string, "
              "mail string, birthdate date")
    a = dimensions.user_keys(spark.createDataFrame(rows, schema)).collect()
    b = dimensions.user_keys(spark.createDataFrame(rows[::-1], schema).repartition(3)).collect()
    key = sorted((r.user_dim_id, r.user_id) for r in a)
    assert key == sorted((r.user_dim_id, r.user_id) for r in b) == [(1, "u2"), (2, "u1"), (3, "u1")]


def test_track_pool_is_repeatable_and_never_null(spark):
    dim = spark.range(20_000).select((F.col("id") + 1).alias("track_dim_id"),
                                     F.concat(F.lit("t"), (F.col("id") % 500).cast("string"))
                                     .alias("track_id"))
    a = dimensions.track_pool(dim, 0.01, seed=3).first().track_ids
    b = dimensions.track_pool(dim.repartition(5), 0.01, seed=3).first().track_ids
    assert a == b and a == sorted(a)
    assert abs(len(a) - 200) <= 4 * (20_000 * 0.01 * 0.99) ** 0.5
    empty = dimensions.track_pool(dim.limit(0), 0.5).first().track_ids
    assert empty == []
    assert len(dimensions.track_pool(dim, 1.0).first().track_ids) == 20_000


def test_active_users_draw_per_day(spark):
    users = spark.range(1, 5001).select(F.col("id").alias("user_dim_id"),
                                        F.col("id").cast("string").alias("user_id"),
                                        F.array().cast("array<string>").alias("track_ids"))
    d1 = {r.user_id for r in dimensions.active_users(users, "2024-03-01", seed=1).collect()}
    d1b = {r.user_id for r in dimensions.active_users(users.repartition(4), "2024-03-01",
                                                      seed=1).collect()}
    d2 = {r.user_id for r in dimensions.active_users(users, "2024-03-02", seed=1).collect()}
    assert d1 == d1b and d1 != d2
    assert abs(len(d1) - 500) <= 4 * (5000 * 0.1 * 0.9) ** 0.5


def test_catalogue_anomaly_rules(spark):
    from listenlake.operators.quality import catalogue_anomalies

    # made-up catalogue rows, one per rule, plus a clean one
    rows = [(0, "ok", "a;b", "al", "n", 1000, "pop"),
            (1, "t1", " ", "al", "n", 1000, "pop"),
            (2, "t2", "a;;b", "al", "n", 1000, "pop"),
            (3, "t3", "a", "al", None, 1000, "pop"),
            (4, "t4", "a", " al", "n", 1000, "pop"),
            (5, "t5", "a", "al", "n", 0, "pop"),
            (6, "t6", "a", "al", "n", 1000, "Pop "),
            (7, "t7", "a; b", "al", " n", None, None)]
    got = {r.row_index: (r.anomaly, r.anomaly_count)
           for r in catalogue_anomalies(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {1: ("missing_artists", 2), 2: ("bad_artist_list", 1), 3: ("missing_title", 1),
                   4: ("padded_title", 1), 5: ("bad_duration", 1), 6: ("unnormalised_genre", 1),
                   7: ("bad_artist_list", 4)}


def test_sizing_grows_with_the_lake():
    from listenlake.session import sizing_conf

    small, large = sizing_conf(10 << 20), sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert 100_000 <= int(large["spark.sql.shuffle.partitions"]) <= 200_000
