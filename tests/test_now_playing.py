"""The live table after any order of arrival, across restarts and folds."""

import pytest
from datadir import data_root
from oracle import diff, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from listenlake.sources.tables import read_table
from listenlake.streaming import now_playing
from listenlake.streaming.ingest import event_stream


@pytest.mark.parametrize("order", ["event_ts", "event_id"])
def test_arrival_order_and_restarts_do_not_matter(spark, scratch, order):
    folder = f"{data_root()}/odd"
    events = read_table(spark, folder, "user_events")
    for half in (1, 0):  # the second run goes on from the first one's checkpoint
        part = events.where(F.pmod(F.xxhash64("event_id"), F.lit(2)) == half)
        part.repartitionByRange(6, order).write.mode("append").parquet(f"{scratch}/landing")
        stream = event_stream(spark, f"{scratch}/landing", max_files_per_trigger=3)
        now_playing.maintain_now_playing(stream, f"{scratch}/live", f"{scratch}/checkpoint", fold_every=3)
    assert diff(spark_rows(now_playing.read_now_playing(spark, f"{scratch}/live")), duckdb_rows(folder, now_playing.NOW_PLAYING_SQL)) == ""
