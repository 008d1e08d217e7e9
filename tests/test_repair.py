"""Lake repair: right rows, few files, nothing left to do after, and a restart after a stop."""

import glob

import pytest
from datadir import data_root
from oracle import diff, duckdb_rows, spark_rows

from listenlake.plans import repair
from listenlake.schemas import LAKE_COLUMNS
from listenlake.sources import lake
from listenlake.sources.tables import read_table


def stored(spark, path):
    return spark_rows(lake.read_lake(spark, path).select(*LAKE_COLUMNS))


def test_repair_survives_a_stop_and_ends_in_order(spark, scratch, monkeypatch):
    folder = f"{data_root()}/odd"
    events = read_table(spark, folder, "user_events")
    for _ in range(2):  # delivered again and again, in small files
        lake.copy_lake(events, f"{scratch}/lake")
    replace, calls = repair._replace_days, []

    def stop_later(*arguments):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(*arguments)

    monkeypatch.setattr(repair, "_replace_days", stop_later)
    with pytest.raises(RuntimeError, match="stopped"):
        repair.repair_lake(spark, f"{scratch}/lake", f"{scratch}/work", batch_days=12)
    first = repair.repair_lake(spark, f"{scratch}/lake", f"{scratch}/work", batch_days=12)
    assert 0 < first
    assert diff(stored(spark, f"{scratch}/lake"), duckdb_rows(folder, repair.LAKE_REPAIR_SQL)) == ""
    days = glob.glob(f"{scratch}/lake/event_year=*/event_month=*/event_day=*")
    assert len(glob.glob(f"{scratch}/lake/**/part-*", recursive=True)) <= len(days)
    assert repair.repair_lake(spark, f"{scratch}/lake", f"{scratch}/work") == 0


def test_large_days_are_split_and_emptied_days_stay_empty(spark, scratch):
    # Made up: every event of the 2nd lies under the 5th, as a wrong clock would leave them.
    rows = spark.range(3000).selectExpr(
        "sha2(string(id), 256) event_id", "timestamp_seconds(1709337600 + id) event_ts", "'play' event_name", "'' ipv4", "string(id) user_id",
        "'a' user_agent", "'t' track_id", "2024 event_year", "3 event_month", "5 event_day")
    lake.copy_lake(rows, f"{scratch}/lake")
    # Without this, adaptive execution puts what is as small as here back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert repair.repair_lake(spark, f"{scratch}/lake", f"{scratch}/work", file_bytes=60_000) == 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = lake.read_lake(spark, f"{scratch}/lake")
    assert found.where("event_day = 2").count() == found.count() == 3000
    assert len(glob.glob(f"{scratch}/lake/event_year=2024/event_month=3/event_day=2/part-*")) > 1
    assert repair.repair_lake(spark, f"{scratch}/lake", f"{scratch}/work", file_bytes=60_000) == 0
