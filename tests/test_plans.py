"""Physical plans keep the properties large runs rely on."""

import datetime as dt

from datadir import data_root
from events import events_df

from listenlake import jobs
from listenlake.sources import lake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.fact_trackplays(spark, f"{data_root()}/sf0.01"))
    scans = [line for line in plan.splitlines() if "user_events.parquet" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema: ")[1]
        assert "ipv4" not in read_schema and "user_agent" not in read_schema


def test_lake_day_scan_prunes_partitions(spark, scratch):
    path = scratch + "/lake"
    rows = [("e1", dt.datetime(2024, 3, 1, 10), "play", "c" * 22, "t"),
            ("e2", dt.datetime(2024, 3, 2, 10), "play", "c" * 22, "t")]
    lake.append_events(events_df(spark, rows), path)
    day = lake.scan_day(lake.read_lake(spark, path), "2024-03-02")
    plan = plan_text(day)
    assert "PartitionFilters: [" in plan and "event_day" in plan.split("PartitionFilters: [")[1]
    assert [r.event_id for r in day.collect()] == ["e2"]


def test_pairing_has_no_single_partition_step(spark):
    plan = plan_text(jobs.play_durations(spark, f"{data_root()}/sf0.01"))
    assert "SinglePartition" not in plan
    # copies are counted before the first shuffle
    assert "partial_count" in plan


def test_top_k_limits_before_the_shuffle(spark):
    df = jobs.top_tracks_per_user(spark, f"{data_root()}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_only_bounded_tables_are_forced_to_broadcast(spark):
    tables = f"{data_root()}/sf0.01"
    facts_plan = jobs.fact_trackplays(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    # only the key-numbering offsets (one row per range partition) are hinted;
    # the user and track dimension joins are left to adaptive execution
    assert facts_plan.count("broadcast") == 1
    weekday_plan = jobs.listening_by_weekday(spark, tables)._jdf.queryExecution() \
        .optimizedPlan().toString()
    # plus the calendar: one row per day of a fixed span
    assert weekday_plan.count("broadcast") == 2


def test_sessions_have_no_single_partition_step(spark):
    plan = plan_text(jobs.listening_sessions(spark, f"{data_root()}/sf0.01"))
    assert "SinglePartition" not in plan
