"""Continuously maintained plays and play facts, corrected by late events.

A play depends only on the events of its (user, track) pair, so each pair is
hashed to one of ``buckets`` pair buckets. Every micro-batch:

1. stages its events under their pair bucket (a partition tagged with the batch
   id, replaced if the batch is replayed);
2. recomputes the plays of the buckets it touched from all staged events of
   those buckets, reading only those partitions, and replaces those bucket
   partitions of the plays table;
3. (fact load) recomputes the fact partitions of every day on which a touched
   pair had a play before or after the batch. The day list is logged per batch
   id before the plays change, so a replayed batch redoes the same days.

A late event therefore corrects the plays of its pair as if it had arrived in
time order; untouched buckets and days are not rewritten. More buckets mean less
rewriting per batch: size ``buckets`` so one bucket is a small slice of the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.timefuncs import utc_date_key
from listenlake.operators.facts import fact_rows_from_plays
from listenlake.operators.plays import play_durations
from listenlake.schemas import EVENT_COLUMNS
from listenlake.sources import warehouse
from listenlake.streaming.ingest import BATCH_COLUMN, _run, write_batch_partitions

BUCKET = "pair_bucket"
PLAY_COLUMNS = ["user_id", "track_id", "play_start_ts", "play_duration_ms"]


def pair_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("user_id", "track_id"), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(f"{BATCH_COLUMN} bigint").parquet(path).take(1)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


class PlayState:
    """Folders holding a stream's staged events and its plays table."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.staged = f"{self.root}/staged_events"
        self.plays = f"{self.root}/plays"
        self.days_log = f"{self.root}/fact_days_log"

    def stage(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Stage a batch; returns the pair buckets it touched (at most ``buckets``)."""
        staged = batch.select(*EVENT_COLUMNS).withColumn(BUCKET, pair_bucket(self.buckets))
        write_batch_partitions(staged, self.staged, batch_id, [BUCKET])
        return sorted(r[0] for r in self.spark.read.parquet(self.staged)
                      .where(F.col(BATCH_COLUMN) == batch_id).select(BUCKET).distinct().collect())

    def recomputed_plays(self, touched: list[int]) -> DataFrame:
        events = self.spark.read.parquet(self.staged).where(F.col(BUCKET).isin(touched))
        return (play_durations(events.select(*EVENT_COLUMNS))
                .withColumn("play_start_date_dim_id", utc_date_key("play_start_ts"))
                .withColumn(BUCKET, pair_bucket(self.buckets)))

    def stored_plays(self) -> DataFrame:
        return self.spark.read.parquet(self.plays)

    def logged_days(self, batch_id: int) -> DataFrame:
        """Date keys that a batch changed; a log that holds no day yet has no columns of its own."""
        return (self.spark.read.schema(f"play_start_date_dim_id int, {BATCH_COLUMN} bigint").parquet(self.days_log)
                .where(F.col(BATCH_COLUMN) == batch_id))

    def replace_buckets(self, plays: DataFrame) -> None:
        # Sorted by date key inside each file, so the per-day fact refresh skips
        # row groups of other days through parquet min/max statistics.
        (plays.hint("rebalance", BUCKET).sortWithinPartitions("play_start_date_dim_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.plays))

    def update(self, batch: DataFrame, batch_id: int) -> list[int]:
        touched = self.stage(batch, batch_id)
        if touched:
            self.replace_buckets(self.recomputed_plays(touched))
        return touched


def maintain_plays(stream: DataFrame, state: PlayState, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep ``state.plays`` equal to play_durations over every event seen so far."""

    def step(batch: DataFrame, batch_id: int) -> None:
        state.update(batch, batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_plays(spark: SparkSession, state: PlayState) -> DataFrame:
    return spark.read.parquet(state.plays).select(*PLAY_COLUMNS)


def maintain_facts(stream: DataFrame, state: PlayState, users: DataFrame, tracks: DataFrame,
                   fact_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``fact_table`` equal to the dated play facts over every event seen so far.

    Only days on which a touched pair has (or had) a play are rewritten; plays
    without a date key are never written.
    """
    spark = state.spark

    def step(batch: DataFrame, batch_id: int) -> None:
        touched = state.stage(batch, batch_id)
        if not touched:
            return
        logged = state.logged_days(batch_id) if _exists(spark, state.days_log) else None
        if logged is None or not logged.take(1):
            pairs = (batch.select("user_id", "track_id").distinct())
            new = state.recomputed_plays(touched)
            keys = new.select("user_id", "track_id", "play_start_date_dim_id")
            if _exists(spark, state.plays):
                old = state.stored_plays().where(F.col(BUCKET).isin(touched)).select(
                    "user_id", "track_id", "play_start_date_dim_id")
                keys = keys.unionByName(old)
            days = (keys.join(pairs, ["user_id", "track_id"], "left_semi")
                    .where(F.col("play_start_date_dim_id").isNotNull())
                    .select("play_start_date_dim_id").distinct())
            write_batch_partitions(days, state.days_log, batch_id, [])
        day_keys = sorted(r[0] for r in state.logged_days(batch_id).select("play_start_date_dim_id").collect())
        state.replace_buckets(state.recomputed_plays(touched))
        if not day_keys:
            return
        plays = (state.stored_plays().where(F.col("play_start_date_dim_id").isin(day_keys))
                 .select(*PLAY_COLUMNS))
        rows = fact_rows_from_plays(plays, users, tracks)
        written = warehouse.write_fact_days(spark, rows, fact_table)
        for key in day_keys:
            if key not in written.date_keys:
                warehouse.clear_fact_day(spark, fact_table, key)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def null_date_plays(spark: SparkSession, state: PlayState) -> int:
    """Plays kept out of the fact table because they have no date key."""
    return spark.read.parquet(state.plays).where(F.col("play_start_date_dim_id").isNull()).count()


