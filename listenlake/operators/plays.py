"""Pairing play and stop events into timed plays.

Within one (user_id, track_id) pair, NULL counting as a value, events are ordered
by event_ts (NULL first) then event_id. Each event looks at the time of the event
before it (``prev_event_ts``):

* its play start is its own time when it is a ``play``, else ``prev_event_ts``;
* its duration is ms(event_ts) - ms(prev_event_ts) when it is a ``stop``, else 0,
  with times floored to whole milliseconds; NULL when either time is NULL.

A play is one (user_id, track_id, start) group and lasts the sum of its events'
durations. Names are compared exactly, so 'PLAY' or 'pause' add nothing but still
move the clock.

Scale: identical landed copies are counted map-side before any shuffle; the
previous-event lookup runs per pair and UTC-day bucket, and only the first event
of a bucket borrows the last time of the pair's previous non-empty bucket from a
small per-bucket summary. A listener or track with a huge share of all events is
therefore spread over as many tasks as it has active days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import MICROS_PER_DAY, floor_millis
from listenlake.operators.keys import expand_copies

EVENT_KEY_COLUMNS = ["user_id", "track_id", "event_ts", "event_id", "event_name"]
_PAIR = ["_ku", "_nu", "_kt", "_nt"]
_NULL_BUCKET = -(1 << 62)


def distinct_events(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per distinct event, with ``copies``, the number of landed rows."""
    return events.groupBy(*scope, *EVENT_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def mark_previous(events: DataFrame, bucket_micros: int = MICROS_PER_DAY,
                  scope: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_event_ts`` to rows that are distinct in their (pair, event_ts, event_id).

    Use on the output of :func:`distinct_events`; other columns are carried along.
    ``scope`` columns (never NULL) split pairs further, e.g. by lake day so each
    day is paired on its own, as a per-day transform sees it.
    """
    pair = [*scope, *_PAIR]
    bucket = [*pair, "_b"]
    keyed = events.withColumns({
        "_ku": F.coalesce(F.col("user_id"), F.lit("")),
        "_nu": F.col("user_id").isNull(),
        "_kt": F.coalesce(F.col("track_id"), F.lit("")),
        "_nt": F.col("track_id").isNull(),
        "_b": F.coalesce(F.floor(F.unix_micros("event_ts") / F.lit(bucket_micros)),
                         F.lit(_NULL_BUCKET)),
    })
    in_bucket = Window.partitionBy(*bucket).orderBy("event_ts", "event_id")
    last_per_bucket = keyed.groupBy(*bucket).agg(F.max("event_ts").alias("_last_ts"))
    by_bucket = Window.partitionBy(*pair).orderBy("_b")
    carried = last_per_bucket.select(
        *bucket, F.lag("_last_ts").over(by_bucket).alias("_prev_bucket_last"))
    marked = (keyed
              .withColumn("_prev_in_bucket", F.lag("event_ts").over(in_bucket))
              .withColumn("_pos", F.row_number().over(in_bucket))
              .join(carried, bucket, "left"))
    prev = F.when(F.col("_pos") == 1, F.col("_prev_bucket_last")).otherwise(
        F.col("_prev_in_bucket"))
    return marked.withColumn("prev_event_ts", prev).drop(
        *_PAIR, "_b", "_prev_in_bucket", "_pos", "_prev_bucket_last")


def play_start(prev: Column) -> Column:
    return F.when(F.col("event_name") == "play", F.col("event_ts")).otherwise(prev)


def play_millis(prev: Column) -> Column:
    return F.when(F.col("event_name") == "stop",
                  floor_millis(F.col("event_ts")) - floor_millis(prev)).otherwise(F.lit(0).cast("bigint"))


def marked_distinct_events(events: DataFrame, bucket_micros: int = MICROS_PER_DAY,
                           scope: Sequence[str] = ()) -> DataFrame:
    """Distinct events with ``copies`` and the previous time seen by the first copy.

    Every later copy of an event sees the copy before it, i.e. its own time.
    """
    return mark_previous(distinct_events(events.select(*scope, *EVENT_KEY_COLUMNS), scope),
                         bucket_micros, scope)


def play_durations(events: DataFrame, bucket_micros: int = MICROS_PER_DAY,
                   scope: Sequence[str] = ()) -> DataFrame:
    """Timed plays: one row per (user_id, track_id, play_start_ts) with summed milliseconds.

    Columns: user_id, track_id, play_start_ts, play_duration_ms (bigint, NULL when
    every part is NULL, e.g. a stop with no earlier event). ``scope`` columns
    are kept in front and pair events within each scope value only.
    """
    marked = marked_distinct_events(events, bucket_micros, scope)
    own = F.col("event_ts")
    first = F.struct(play_start(F.col("prev_event_ts")).alias("play_start_ts"),
                     play_millis(F.col("prev_event_ts")).alias("ms"))
    later = F.struct(play_start(own).alias("play_start_ts"), play_millis(own).alias("ms"))
    parts = marked.select(
        *scope, "user_id", "track_id",
        F.inline(F.when(F.col("copies") > 1, F.array(first, later)).otherwise(F.array(first))))
    return (parts.groupBy(*scope, "user_id", "track_id", "play_start_ts")
            .agg(F.sum("ms").alias("play_duration_ms")))


def play_marks(events: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Every landed event with prev_event_ts, play_start_ts and its own play_duration_ms.

    One row per input row, copies included.
    """
    marked = marked_distinct_events(events, bucket_micros)
    rows = expand_copies(marked, "copies", "_copy", ["event_id", "event_ts"])
    prev = F.when(F.col("_copy") == 0, F.col("prev_event_ts")).otherwise(F.col("event_ts"))
    return rows.select(
        "event_id", "event_ts", "event_name", "user_id", "track_id",
        prev.alias("prev_event_ts"), play_start(prev).alias("play_start_ts"),
        play_millis(prev).alias("play_duration_ms"))


def orphan_stops(events: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Stops with no previous event time: they open a NULL-start, NULL-length play.

    The first copy of a stop is an orphan when its pair has no earlier event (or
    that event has no time); later copies are orphans only when the stop itself
    has no time.
    """
    marked = marked_distinct_events(events, bucket_micros).where(F.col("event_name") == "stop")
    orphans = (F.when(F.col("prev_event_ts").isNull(), 1).otherwise(0)
               + F.when(F.col("event_ts").isNull(), F.col("copies") - 1).otherwise(0))
    counted = marked.withColumn("_orphans", orphans).where(F.col("_orphans") > 0)
    rows = expand_copies(counted, "_orphans", "_copy", ["event_id", "event_ts"])
    return rows.select("event_id", "event_ts", "user_id", "track_id")


# Expected-result SQL (DuckDB, over a ``user_events`` view) stating what the pairing
# returns, used by the tests as an independent check.
def marked_events_cte(source: str = "user_events", scope: str = "") -> str:
    """CTEs ``marked``, ``play_parts`` and ``plays`` over ``source``, paired within ``scope``."""
    scope_key = f"{scope}, " if scope else ""
    return f"""
marked AS (
    SELECT {scope_key}event_id, event_ts, event_name, user_id, track_id,
           lag(event_ts) OVER (PARTITION BY {scope_key}user_id, track_id
                               ORDER BY event_ts NULLS FIRST, event_id) AS prev_event_ts
    FROM {source}
), play_parts AS (
    SELECT *,
           CASE WHEN event_name = 'play' THEN event_ts ELSE prev_event_ts END AS play_start_ts,
           CASE WHEN event_name = 'stop'
                THEN epoch_us(event_ts) // 1000 - epoch_us(prev_event_ts) // 1000
                ELSE 0 END AS part_ms
    FROM marked
), plays AS (
    SELECT {scope_key}user_id, track_id, play_start_ts,
           CAST(sum(part_ms) AS BIGINT) AS play_duration_ms
    FROM play_parts GROUP BY ALL
)"""


MARKED_EVENTS_CTE = marked_events_cte()

PLAY_MARKS_SQL = f"""WITH {MARKED_EVENTS_CTE}
SELECT event_id, event_ts, event_name, user_id, track_id, prev_event_ts, play_start_ts,
       CAST(part_ms AS BIGINT) AS play_duration_ms
FROM play_parts"""

PLAY_DURATIONS_SQL = f"""WITH {MARKED_EVENTS_CTE}
SELECT * FROM plays"""

ORPHAN_STOPS_SQL = f"""WITH {MARKED_EVENTS_CTE}
SELECT event_id, event_ts, user_id, track_id
FROM marked WHERE event_name = 'stop' AND prev_event_ts IS NULL"""
