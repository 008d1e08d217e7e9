"""Lake appends and day replacement; warehouse creation, dimension and fact writes."""

import datetime as dt

import pytest
from events import events_df
from pyspark.sql import functions as F

from listenlake.schemas import FACT_COLUMNS
from listenlake.sources import lake, warehouse

U = "b" * 22


def two_day_events(spark):
    return events_df(spark, [
        ("e1", dt.datetime(2024, 3, 1, 10), "play", U, "t"),
        ("e2", dt.datetime(2024, 3, 1, 10, 5), "stop", U, "t"),
        ("e3", dt.datetime(2024, 3, 2, 9), "play", U, "t"),
        ("e4", None, "stop", U, "t")])


def test_append_doubles_and_partitions_by_utc_date(spark, scratch):
    path = scratch + "/lake"
    ev = two_day_events(spark)
    lake.append_events(ev, path)
    lake.append_events(ev, path)
    back = lake.read_lake(spark, path)
    assert back.count() == 8
    parts = {(r.event_id, r.event_year, r.event_month, r.event_day) for r in back.collect()}
    assert ("e3", 2024, 3, 2) in parts and ("e4", None, None, None) in parts
    day = lake.scan_day(back, "2024-03-01")
    assert sorted(r.event_id for r in day.collect()) == ["e1", "e1", "e2", "e2"]
    with pytest.raises(lake.MissingLakeDay):
        lake.scan_day(back, "2024-03-05")


def test_replace_day_touches_only_that_day(spark, scratch):
    path = scratch + "/lake"
    ev = two_day_events(spark)
    lake.append_events(ev, path)
    lake.append_events(ev, path)
    for _ in range(2):
        lake.replace_day(ev, path, "2024-03-01")
    back = lake.read_lake(spark, path)
    ids = sorted(r.event_id for r in back.collect())
    assert ids == ["e1", "e2", "e3", "e3", "e4", "e4"]
    lake.replace_day(ev.limit(0), path, "2024-03-02")
    ids = sorted(r.event_id for r in lake.read_lake(spark, path).collect())
    assert ids == ["e1", "e2", "e4", "e4"]


def _fresh_db(spark, scratch, name):
    warehouse.create_warehouse(spark, name, scratch + "/" + name, reset=True)
    return name


def test_warehouse_create_keeps_rows_unless_reset(spark, scratch):
    db = _fresh_db(spark, scratch, "wh_keep")
    spark.createDataFrame([(1, 2, 3, 20240301)], ", ".join(
        f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["bigint", "bigint", "bigint", "int"]))
    ).write.insertInto(f"{db}.fct_trackplays")
    warehouse.create_warehouse(spark, db, scratch + "/" + db)
    assert spark.table(f"{db}.fct_trackplays").count() == 1
    warehouse.create_warehouse(spark, db, scratch + "/" + db, reset=True)
    assert spark.table(f"{db}.fct_trackplays").count() == 0
    parts = [r for r in warehouse.describe_warehouse(spark, db).collect() if r.is_partition]
    assert [(r.table_name, r.column_name) for r in parts] == [
        ("fct_trackplays", "play_start_date_dim_id")]


def test_dimension_overwrite_by_name_and_safe_on_failure(spark, scratch):
    db = _fresh_db(spark, scratch, "wh_dims")
    table = f"{db}.dim_tracks"
    cols = ("track_id string, duration_ms long, track_dim_id long, track_name string, "
            "artists array<string>, album_name string, track_genre string")
    rows = spark.createDataFrame([("t1", 5, 1, "n", ["a"], "al", "g")], cols)
    warehouse.overwrite_dimension(spark, rows, table)
    warehouse.overwrite_dimension(spark, rows, table)
    got = spark.table(table).collect()
    assert [(r.track_dim_id, r.track_id, r.duration_ms) for r in got] == [(1, "t1", 5)]
    too_big = spark.createDataFrame([("t2", 2 ** 40, 2, "n", ["a"], "al", "g")], cols)
    with pytest.raises(Exception):
        warehouse.overwrite_dimension(spark, too_big, table)
    assert [r.track_id for r in spark.table(table).collect()] == ["t1"]


def _facts(spark, rows):
    return spark.createDataFrame(rows, "user_dim_id bigint, track_dim_id bigint, "
                                       "play_duration_ms bigint, play_start_date_dim_id int")


def test_fact_days_replace_only_days_written(spark, scratch):
    db = _fresh_db(spark, scratch, "wh_facts")
    table = f"{db}.fct_trackplays"
    _facts(spark, [(1, 1, 1000, 20231231), (2, 2, 5, 20240315)]).write.insertInto(table)
    new = _facts(spark, [(3, 3, 7, 20240315), (4, 4, 8, 20240316), (5, 5, 9, None)])
    for _ in range(2):
        report = warehouse.write_fact_days(spark, new, table)
    assert (report.written_rows, report.null_date_key_rows) == (2, 1)
    got = sorted(tuple(r) for r in spark.table(table).select(*FACT_COLUMNS).collect())
    assert got == [(1, 1, 1000, 20231231), (3, 3, 7, 20240315), (4, 4, 8, 20240316)]
    report = warehouse.replace_fact_day(spark, new.where("user_dim_id = 5"), table, 20240316)
    assert report.null_date_key_rows == 1
    got = sorted(tuple(r) for r in spark.table(table).select(*FACT_COLUMNS).collect())
    assert got == [(1, 1, 1000, 20231231), (3, 3, 7, 20240315)]
    warehouse.replace_all_facts(spark, new, table)
    got = sorted(tuple(r) for r in spark.table(table).select(*FACT_COLUMNS).collect())
    assert got == [(3, 3, 7, 20240315), (4, 4, 8, 20240316)]
    big = _facts(spark, [(1, 1, 3_000_000_000, 20240317)])
    warehouse.write_fact_days(spark, big, table)
    assert spark.table(table).where(F.col("play_duration_ms") > 2 ** 31).count() == 1


def test_fact_files_follow_size_not_tasks(spark, scratch):
    db = _fresh_db(spark, scratch, "wh_files")
    table = f"{db}.fct_trackplays"
    days = spark.range(4000, numPartitions=8).selectExpr(
        "id as user_dim_id", "id as track_dim_id", "id as play_duration_ms", "cast(20240301 + id % 20 as int) as play_start_date_dim_id")
    for write in (warehouse.write_fact_days, warehouse.replace_all_facts):
        assert write(spark, days, table).written_rows == 4000
        stored = spark.table(table)
        assert (stored.count(), stored.select(F.input_file_name()).distinct().count()) == (4000, 20)


def test_validation_reasons_and_strict_mode(spark, scratch):
    from listenlake.operators.quality import validate_events

    good = "d" * 22
    rows = [("v1", dt.datetime(2024, 3, 1), "play", good, "t"),
            ("v2", dt.datetime(2024, 3, 1), "pause", good, "t"),
            ("v3", dt.datetime(2024, 3, 1), "play", "_", "t"),
            ("v4", dt.datetime(2024, 3, 1), "play", "d" * 21, "t"),
            ("v5", None, "play", good, "t")]
    ev = events_df(spark, rows)
    got = {r.event_id: r.reject_reason for r in validate_events(ev).collect()}
    assert got == {"v1": None, "v2": "bad_event_name", "v3": "bad_user_id",
                   "v4": "bad_user_id", "v5": "missing_field"}
    assert validate_events(ev.where("event_id = 'v1'"), strict=True).count() == 1
    with pytest.raises(Exception):
        validate_events(ev, strict=True).collect()
    lake.load_validated(ev, scratch + "/lake", scratch + "/quarantine")
    assert [r.event_id for r in lake.read_lake(spark, scratch + "/lake").collect()] == ["v1"]
    assert spark.read.parquet(scratch + "/quarantine").count() == 4
