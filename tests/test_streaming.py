"""Streaming loads: several landed files, late events, restarts from the checkpoint."""

import os
import shutil
from collections import Counter

from datadir import data_root
from events import events_df
from oracle import spark_rows
from pyspark.sql import functions as F

from listenlake import jobs
from listenlake.operators import facts, plays
from listenlake.schemas import FACT_COLUMNS, LAKE_COLUMNS
from listenlake.sources import lake, warehouse
from listenlake.sources.tables import read_table
from listenlake.streaming import ingest
from listenlake.streaming import plays as stream_plays


def land_in_waves(spark, tables, landing, waves=3):
    """Split the event table into files that land one after another, late rows last."""
    events = read_table(spark, tables, "user_events").select(
        *LAKE_COLUMNS, (F.abs(F.xxhash64("event_id")) % waves).alias("_wave"))
    paths = []
    for w in range(waves):
        path = f"{landing}/wave{w}"
        events.where(F.col("_wave") == w).drop("_wave").coalesce(1).write.parquet(path)
        paths.append(path)
    return events.drop("_wave"), paths


def copy_wave(spark, src, landing, name):
    """Land one wave as one parquet file in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")]
    assert len(part) == 1
    shutil.copy(os.path.join(src, part[0]), os.path.join(landing, name + ".parquet"))


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    tables = f"{data_root()}/sf0.01"
    events, waves = land_in_waves(spark, tables, scratch + "/waves")
    landing, lake_path, ckpt = scratch + "/landing", scratch + "/lake", scratch + "/ckpt"
    copy_wave(spark, waves[0], landing, "f0")
    ingest.ingest_to_lake(ingest.event_stream(spark, landing, max_files_per_trigger=1), lake_path, ckpt)
    ingest.ingest_to_lake(ingest.event_stream(spark, landing, max_files_per_trigger=1), lake_path, ckpt)
    copy_wave(spark, waves[1], landing, "f1")
    copy_wave(spark, waves[2], landing, "f2")
    ingest.ingest_to_lake(ingest.event_stream(spark, landing, max_files_per_trigger=1), lake_path, ckpt)
    got = Counter(r.event_id for r in ingest.read_stream_lake(spark, lake_path).collect())
    assert got == Counter(r.event_id for r in events.collect())


def test_validated_ingest_replays_cleanly(spark, scratch):
    tables = f"{data_root()}/odd"
    events, waves = land_in_waves(spark, tables, scratch + "/waves", waves=2)
    landing = scratch + "/landing"
    copy_wave(spark, waves[0], landing, "f0")
    copy_wave(spark, waves[1], landing, "f1")
    stream = ingest.event_stream(spark, landing, max_files_per_trigger=1)
    lake_path, quarantine, ckpt = scratch + "/lake", scratch + "/quarantine", scratch + "/ckpt"
    ingest.validated_ingest(stream, lake_path, quarantine, ckpt)
    # replaying micro-batch 0 rewrites only its own partitions, so nothing doubles
    step_rows = ingest.read_validated(spark, lake_path, quarantine).count()
    first = spark.read.parquet(lake_path).where("batch_id = 0").drop("batch_id")
    replay = first.select(*LAKE_COLUMNS).collect()
    ingest.write_batch_partitions(spark.createDataFrame(replay, first.select(*LAKE_COLUMNS).schema),
                                  lake_path, 0, ["event_year", "event_month", "event_day"])
    assert ingest.read_validated(spark, lake_path, quarantine).count() == step_rows
    assert step_rows == events.count()


def test_stream_plays_and_facts_match_batch_with_late_events(spark, scratch):
    tables = f"{data_root()}/sf0.01"
    events, waves = land_in_waves(spark, tables, scratch + "/waves")
    landing = scratch + "/landing"
    db = "stream_facts_test"
    warehouse.create_warehouse(spark, db, scratch + "/" + db, reset=True)
    from listenlake import jobs
    users, tracks = jobs.user_keys(spark, tables), jobs.track_dim(spark, tables)
    state = stream_plays.PlayState(spark, scratch + "/state", buckets=16)
    ckpt = scratch + "/ckpt"
    for i, w in enumerate(waves):
        copy_wave(spark, w, landing, f"f{i}")
        stream_plays.maintain_facts(ingest.event_stream(spark, landing, max_files_per_trigger=1),
                                    state, users, tracks, f"{db}.fct_trackplays", ckpt)
    expected_plays = spark_rows(plays.play_durations(events))
    assert Counter(spark_rows(stream_plays.read_plays(spark, state))) == Counter(expected_plays)
    expected_facts = spark_rows(facts.fact_trackplays(events, users, tracks)
                                .where("play_start_date_dim_id IS NOT NULL"))
    got = spark_rows(spark.table(f"{db}.fct_trackplays").select(*FACT_COLUMNS))
    assert Counter(got) == Counter(expected_facts)


def test_facts_start_with_an_orphan_stop(spark, scratch):
    db, location = jobs.fresh_database(spark, "orphan")
    warehouse.create_warehouse(spark, db, location)
    users = spark.createDataFrame([("u", 1)], "user_id string, user_dim_id bigint")
    tracks = spark.createDataFrame([("t", 2)], "track_id string, track_dim_id bigint")
    state = stream_plays.PlayState(spark, scratch + "/state", buckets=2)
    for events in ([("a", 60, "stop", "u", "t")], [("b", 0, "play", "u", "t")]):  # the play comes late
        lake.with_partition_columns(events_df(spark, events)).write.mode("append").parquet(scratch + "/landing")
        stream_plays.maintain_facts(ingest.event_stream(spark, scratch + "/landing"), state, users, tracks, f"{db}.fct_trackplays", scratch + "/ckpt")
        found = [tuple(row) for row in spark.table(f"{db}.fct_trackplays").select(*FACT_COLUMNS).collect()]
    assert found == [(1, 2, 60_000, 20240310)]
