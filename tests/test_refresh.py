"""Merges keep keys, repeat without effect and leave the old rows when they fail; event facts account for every id."""

import pytest
from datadir import data_root
from oracle import spark_rows
from pyspark.sql import functions as F

from listenlake import jobs
from listenlake.plans import event_facts, refresh
from listenlake.sources import warehouse
from listenlake.sources.tables import read_table


@pytest.fixture()
def database(spark):
    name, location = jobs.fresh_database(spark, "merge")
    warehouse.create_warehouse(spark, name, location)
    return name


def test_profiles_merge_twice_and_after_a_failure(spark, database):
    folder = f"{data_root()}/odd"
    events, profiles = read_table(spark, folder, "user_events"), read_table(spark, folder, "user_profiles")
    refresh.merge_listeners(spark, events, database)
    keys = {row.user_id: row.user_dim_id for row in spark.table(f"{database}.dim_users").collect()}
    refresh.merge_profiles(spark, profiles.where("user_id < '8'"), database)
    before = sorted(spark_rows(spark.table(f"{database}.dim_users")), key=str)
    broken = profiles.withColumn("birthdate", F.when(F.col("user_id") > "f", F.raise_error(F.lit("broken"))).cast("date"))
    with pytest.raises(Exception, match="broken"):
        refresh.merge_profiles(spark, broken, database)
    assert sorted(spark_rows(spark.table(f"{database}.dim_users")), key=str) == before
    refresh.merge_profiles(spark, profiles, database)
    once = sorted(spark_rows(spark.table(f"{database}.dim_users")), key=str)
    refresh.merge_profiles(spark, profiles, database)
    assert sorted(spark_rows(spark.table(f"{database}.dim_users")), key=str) == once
    merged = {row.user_id: row.user_dim_id for row in spark.table(f"{database}.dim_users").collect()}
    assert len(merged) == len(once) and all(merged[user] == key for user, key in keys.items())
    assert sorted(merged.values()) == list(range(1, len(merged) + 1))


def test_track_details_update_every_row_of_a_track(spark, database):
    spark.createDataFrame([(4, "a", "old", ["x"], "album", "pop", 1), (9, "a", None, None, None, "rock", 2), (2, "b", "b", None, None, None, 3)],
                          spark.table(f"{database}.dim_tracks").schema).write.insertInto(f"{database}.dim_tracks")
    details = spark.createDataFrame([(1, 2, "a", "late", 7), (2, 1, "a", "new", None), (1, 1, "d", "D", 5), (1, 3, "c", None, None), (3, 1, None, "x", 1)],
                                    "request_id bigint, item_pos int, track_id string, track_name string, duration_ms int")
    for _ in range(2):
        refresh.merge_track_details(spark, details, database)
        rows = {row.track_dim_id: (row.track_id, row.track_name, row.duration_ms) for row in spark.table(f"{database}.dim_tracks").collect()}
        assert rows == {2: ("b", "b", 3), 4: ("a", "new", 1), 9: ("a", "new", 2), 10: ("c", None, None), 11: ("d", "D", 5)}


def test_every_event_is_stored_or_quarantined_once(spark, database):
    events = read_table(spark, f"{data_root()}/odd", "user_events")
    event_facts.load_event_facts(spark, events.where("event_day < 12"), database)  # as if stopped, then started again
    for _ in range(2):
        event_facts.load_event_facts(spark, events, database)
        stored = [row.event_id for name in (event_facts.FACTS, event_facts.QUARANTINE)
                  for row in spark.table(f"{database}.{name}").select("event_id").collect()]
        assert sorted(stored) == sorted(row.event_id for row in events.select("event_id").distinct().collect())
