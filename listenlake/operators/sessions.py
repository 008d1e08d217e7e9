"""Listening sessions: a listener's plays split where they pause for a while.

Plays of one listener (NULL counting as a listener) are ordered by start time,
then track id (NULL first). A play opens a new session when it is the
listener's first play or starts more than ``gap`` after the end (start plus
duration, a NULL duration counting as 0) of the play before it. A session is
reported with its first start, its last end, its plays, distinct tracks and
summed milliseconds. Plays without a start time belong to no session.

Scale: a listener's timeline is split into UTC-day buckets. Inside a bucket a
window gives each play the previous end and the running session start; the
first play of a bucket, and plays before the bucket's first session start,
borrow those values from a per-bucket summary, which has one row per listener
and active day. A listener with a huge history is spread over its active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import MICROS_PER_DAY
from listenlake.operators.plays import MARKED_EVENTS_CTE

DEFAULT_GAP_MINUTES = 30
_USER = ["_ku", "_nu"]
_BUCKET = _USER + ["_b"]


def _ordered(cols=()):
    return [*cols, F.col("play_start_ts").asc(), F.col("track_id").asc_nulls_first()]


def listening_sessions(plays: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES,
                       bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """One row per session: user_id, session_start_ts, session_end_ts, plays,
    distinct_tracks, total_play_ms (NULL when every duration is NULL)."""
    gap_us = gap_minutes * 60 * 1_000_000
    base = (plays.where(F.col("play_start_ts").isNotNull())
            .select("user_id", "track_id", "play_start_ts", "play_duration_ms")
            .withColumns({
                "_ku": F.coalesce(F.col("user_id"), F.lit("")),
                "_nu": F.col("user_id").isNull(),
                "_b": F.floor(F.unix_micros("play_start_ts") / F.lit(bucket_micros)),
                "_start_us": F.unix_micros("play_start_ts"),
                "_end_us": F.unix_micros("play_start_ts")
                + F.coalesce(F.col("play_duration_ms"), F.lit(0)) * 1000,
            }))
    in_bucket = Window.partitionBy(*_BUCKET).orderBy(*_ordered())

    # previous play's end: in-bucket lag, or the last play of the previous bucket
    last_end = (base.groupBy(*_BUCKET)
                .agg(F.max_by("_end_us", F.struct("_start_us", F.coalesce("track_id", F.lit(""))))
                     .alias("_last_end")))
    by_bucket = Window.partitionBy(*_USER).orderBy("_b")
    carried_end = last_end.select(*_BUCKET, F.lag("_last_end").over(by_bucket).alias("_carry_end"))
    marked = (base.withColumn("_pos", F.row_number().over(in_bucket))
              .withColumn("_lag_end", F.lag("_end_us").over(in_bucket))
              .join(carried_end, _BUCKET, "left")
              .withColumn("_prev_end", F.when(F.col("_pos") == 1, F.col("_carry_end"))
                          .otherwise(F.col("_lag_end")))
              .withColumn("_opens", F.col("_prev_end").isNull()
                          | (F.col("_start_us") - F.col("_prev_end") > gap_us)))

    # session start: running max of opening starts, carried over from earlier buckets
    opened = F.when(F.col("_opens"), F.col("_start_us"))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_open = marked.groupBy(*_BUCKET).agg(F.max(opened).alias("_bucket_open"))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried_open = last_open.select(*_BUCKET, F.max("_bucket_open").over(before).alias("_carry_open"))
    sessioned = (marked.withColumn("_run_open", F.max(opened).over(running))
                 .join(carried_open, _BUCKET, "left")
                 .withColumn("_session_us", F.coalesce("_run_open", "_carry_open")))
    return (sessioned.groupBy("user_id", "_session_us")
            .agg(F.max("_end_us").alias("_last_us"), F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("track_id").alias("distinct_tracks"),
                 F.sum("play_duration_ms").alias("total_play_ms"))
            .select("user_id", F.timestamp_micros("_session_us").alias("session_start_ts"),
                    F.timestamp_micros("_last_us").alias("session_end_ts"),
                    "plays", "distinct_tracks", "total_play_ms"))


# Expected-result SQL (DuckDB, over a ``user_events`` view) used by the tests.
LISTENING_SESSIONS_SQL = f"""WITH {MARKED_EVENTS_CTE},
timed AS (
    SELECT user_id, track_id, play_start_ts, play_duration_ms, epoch_us(play_start_ts) AS s,
           epoch_us(play_start_ts) + coalesce(play_duration_ms, 0) * 1000 AS e
    FROM plays WHERE play_start_ts IS NOT NULL
), flagged AS (
    SELECT *, lag(e) OVER w AS prev_e FROM timed
    WINDOW w AS (PARTITION BY user_id ORDER BY s, track_id NULLS FIRST)
), opened AS (
    SELECT *, max(CASE WHEN prev_e IS NULL OR s - prev_e > {DEFAULT_GAP_MINUTES * 60_000_000}
                       THEN s END)
                  OVER (PARTITION BY user_id ORDER BY s, track_id NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_s
    FROM flagged
)
SELECT user_id, make_timestamp(session_s) AS session_start_ts, make_timestamp(max(e)) AS session_end_ts,
       count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       CAST(sum(play_duration_ms) AS BIGINT) AS total_play_ms
FROM opened GROUP BY user_id, session_s"""
