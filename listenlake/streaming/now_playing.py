"""A live table of what every listener is playing, kept current from the event stream.

The stream's own keyed state holds the latest event of each (listener, track) pair,
so an event is compared with one stored event and no history is read again. A stop
that arrives before its play therefore still closes it. Each micro-batch writes the
pairs it changed under its batch id, and a batch that is replayed after a crash
replaces its own earlier attempt. From time to time all changes so far are folded
into one row a pair; readers take the last fold and the changes since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.streaming.ingest import BATCH_COLUMN, _run, write_batch_partitions

PAIR = ["user_id", "track_id"]
LATEST = "struct<event_ts: timestamp, event_id: string, event_name: string, ipv4: string, user_agent: string>"
CHANGES_SCHEMA = f"user_id string, track_id string, latest {LATEST}, {BATCH_COLUMN} bigint"
FOLD_EVERY = 100


def latest_events(events: DataFrame) -> DataFrame:
    """The latest play or stop of each pair; events without a time, listener or track do not count."""
    counting = events.where(F.col("event_name").isin("play", "stop") & F.col("event_ts").isNotNull()
                            & F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    return counting.groupBy(*PAIR).agg(F.max(F.struct("event_ts", "event_id", "event_name", "ipv4", "user_agent")).alias("latest"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CHANGES_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHANGES_SCHEMA)


def _latest_stored(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    folds = _stored(spark, f"{root}/folded")
    last = folds.select(F.max(BATCH_COLUMN)).first()[0]
    last = -1 if last is None else last
    changes = _stored(spark, f"{root}/changes").where(F.col(BATCH_COLUMN) > last)
    if upto is not None:
        changes = changes.where(F.col(BATCH_COLUMN) <= upto)
    rows = folds.where(F.col(BATCH_COLUMN) == last).unionByName(changes)
    return rows.groupBy(*PAIR).agg(F.max("latest").alias("latest"))


def maintain_now_playing(stream: DataFrame, root: str, checkpoint: str, fold_every: int = FOLD_EVERY, available_now: bool = True) -> StreamingQuery:
    """Keep the live table under ``root`` current; restarted from ``checkpoint``, it goes on where it stopped."""
    root = root.rstrip("/")

    def step(changed: DataFrame, batch_id: int) -> None:
        write_batch_partitions(changed, f"{root}/changes", batch_id, [])
        if batch_id % fold_every == fold_every - 1:
            write_batch_partitions(_latest_stored(changed.sparkSession, root, batch_id), f"{root}/folded", batch_id, [])

    writer = latest_events(stream).writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_now_playing(spark: SparkSession, root: str) -> DataFrame:
    """One row for each pair whose latest event is a play: when it began, and from where."""
    return _latest_stored(spark, root.rstrip("/")).where("latest.event_name = 'play'").select(
        *PAIR, F.col("latest.event_ts").alias("playing_since"), "latest.event_id", "latest.ipv4", "latest.user_agent")


# Expected-result SQL (DuckDB, over a ``user_events`` view) used by the tests.
NOW_PLAYING_SQL = """
SELECT user_id, track_id, event_ts AS playing_since, event_id, ipv4, user_agent FROM (
    SELECT * FROM user_events
    WHERE event_name IN ('play', 'stop') AND event_ts IS NOT NULL AND user_id IS NOT NULL AND track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, track_id ORDER BY event_ts DESC, event_id DESC) = 1)
WHERE event_name = 'play'"""
