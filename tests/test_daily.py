"""Daily plans: transform reruns, missing days, resumable backfills, month seeding."""

import datetime as dt

import pytest
from datadir import data_root
from pyspark.sql import functions as F

from listenlake.plans import daily, initial
from listenlake.schemas import FACT_COLUMNS
from listenlake.sources import lake
from listenlake.sources.tables import read_table


@pytest.fixture(scope="module")
def loaded(spark):
    tables = f"{data_root()}/sf0.01"
    db = "daily_plans_test"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    initial.initial_load(spark, read_table(spark, tables, "raw_tracks"),
                         read_table(spark, tables, "user_profiles"), db)
    return tables, db


def fact_rows(spark, db):
    rows = [tuple(r) for r in spark.table(f"{db}.fct_trackplays").select(*FACT_COLUMNS).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v or 0) for v in r))


def test_transform_reruns_and_missing_days(spark, loaded):
    tables, db = loaded
    events = read_table(spark, tables, "user_events")
    first = daily.transform_day(spark, db, events, "2024-03-15")
    once = fact_rows(spark, db)
    daily.transform_day(spark, db, events, "2024-03-15")
    assert fact_rows(spark, db) == once
    assert all(r[3] == 20240315 for r in once)
    assert first.report.written_rows == len(once)
    assert first.report.written_rows + first.report.null_date_key_rows \
        + first.report.other_date_key_rows == first.rows.count()
    with pytest.raises(lake.MissingLakeDay):
        daily.transform_day(spark, db, events, "2019-01-01")
    assert fact_rows(spark, db) == once


def test_backfill_resumes_without_redoing_days(spark, loaded, scratch):
    tables, db = loaded
    events = read_table(spark, tables, "user_events")
    runs = read_table(spark, tables, "run_dates")
    spark.sql(f"TRUNCATE TABLE {db}.fct_trackplays")
    progress = scratch + "/progress"
    # a first run that stopped after two batches: only its logged days are done
    partial = runs.where(F.col("run_id") <= 9)
    first = daily.backfill(spark, db, events, partial, progress, batch_days=3)
    report = daily.backfill(spark, db, events, runs, progress, batch_days=3)
    assert set(first.transformed) <= set(report.already_done)
    assert not set(report.transformed) & set(report.already_done)
    assert dt.date(2024, 4, 2) in report.without_lake_rows
    bad = {r.run_id for r in report.invalid_requests.collect()}
    assert {3, 8, 12, 16, 22, 41, 44} <= bad
    resumed = fact_rows(spark, db)
    spark.sql(f"TRUNCATE TABLE {db}.fct_trackplays")
    daily.backfill(spark, db, events, runs, scratch + "/progress_fresh", batch_days=31)
    assert fact_rows(spark, db) == resumed
