"""Streaming jobs over a folder of raw tables, run to completion.

Each job treats ``user_events.parquet`` in the tables folder as the landing
zone of an event stream, processes everything available (``availableNow``),
and returns its output read back. Checkpoints and outputs go to a fresh folder
under the session's warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake import jobs
from listenlake.plans import initial
from listenlake.schemas import FACT_COLUMNS, LAKE_SCHEMA
from listenlake.sources.tables import read_table, table_path
from listenlake.streaming import ingest, now_playing
from listenlake.streaming import plays as stream_plays


def _events(spark: SparkSession, tables: str) -> DataFrame:
    """The event table as a stream, whether it is one file or a folder of them."""
    path = table_path(tables, "user_events")
    files = spark.read.schema(LAKE_SCHEMA).parquet(path).inputFiles()
    if any(file.endswith("/user_events.parquet") for file in files):
        return ingest.event_stream(spark, tables, file_pattern="user_events.parquet")
    return ingest.event_stream(spark, path)


def stream_lake_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream every event into a fresh lake exactly once; the lake after."""
    root = jobs.scratch_folder(spark, "stream_ingest")
    ingest.ingest_to_lake(_events(spark, tables), f"{root}/lake", f"{root}/checkpoint")
    return ingest.read_stream_lake(spark, f"{root}/lake")


def stream_event_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Stream events through validation into lake and quarantine; both read back."""
    root = jobs.scratch_folder(spark, "stream_validate")
    ingest.validated_ingest(_events(spark, tables), f"{root}/lake", f"{root}/quarantine",
                            f"{root}/checkpoint")
    return ingest.read_validated(spark, f"{root}/lake", f"{root}/quarantine")


def stream_play_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Plays maintained from the event stream; the plays table after."""
    root = jobs.scratch_folder(spark, "stream_plays")
    state = stream_plays.PlayState(spark, root)
    stream_plays.maintain_plays(_events(spark, tables), state, f"{root}/checkpoint")
    return stream_plays.read_plays(spark, state)


def stream_fact_load(spark: SparkSession, tables: str) -> DataFrame:
    """Fact table kept current from the event stream; the table after."""
    db, location = jobs.fresh_database(spark, "stream_facts")
    initial.initial_load(spark, read_table(spark, tables, "raw_tracks"),
                         read_table(spark, tables, "user_profiles"), db, location,
                         seed=jobs.DEFAULT_SEED)
    root = jobs.scratch_folder(spark, "stream_facts")
    state = stream_plays.PlayState(spark, root)
    stream_plays.maintain_facts(_events(spark, tables), state, spark.table(f"{db}.dim_users"),
                                spark.table(f"{db}.dim_tracks"), f"{db}.fct_trackplays",
                                f"{root}/checkpoint")
    return spark.table(f"{db}.fct_trackplays").select(*FACT_COLUMNS)


def stream_now_playing(spark: SparkSession, tables: str) -> DataFrame:
    """What every listener is playing once the event stream is processed."""
    root = jobs.scratch_folder(spark, "now_playing")
    now_playing.maintain_now_playing(_events(spark, tables), root, f"{root}/checkpoint")
    return now_playing.read_now_playing(spark, root)
