"""From timed plays to fact rows: date key, user key, track key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listenlake.functions.timefuncs import utc_date_key
from listenlake.operators.dimensions import TRACK_DIMENSION_CTE, USER_KEYS_CTE
from listenlake.operators.plays import MARKED_EVENTS_CTE, marked_events_cte, play_durations
from listenlake.schemas import FACT_COLUMNS


def with_date_key(plays: DataFrame) -> DataFrame:
    """Replace play_start_ts by its UTC yyyyMMdd key (NULL for a NULL start)."""
    return plays.select("user_id", "track_id", "play_duration_ms",
                        utc_date_key("play_start_ts").alias("play_start_date_dim_id"))


def lookup_user_keys(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Swap user_id for user_dim_id; unknown and NULL users keep a NULL key.

    A user id delivered in several profiles matches each of them. No broadcast
    is forced: the dimension grows with the listener base, so adaptive execution
    picks a broadcast only when the measured side is small, and splits skewed
    partitions (a hot listener) otherwise.
    """
    keys = users.select("user_id", "user_dim_id")
    return rows.join(keys, "user_id", "left").drop("user_id")


def lookup_track_keys(rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Swap track_id for track_dim_id; plays of unknown or NULL tracks are dropped."""
    keys = tracks.select("track_id", "track_dim_id")
    return rows.join(keys, "track_id", "inner").drop("track_id")


def fact_rows_from_plays(plays: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Fact rows (user_dim_id, track_dim_id, play_duration_ms, play_start_date_dim_id)."""
    keyed = lookup_track_keys(lookup_user_keys(with_date_key(plays), users), tracks)
    return keyed.select(*FACT_COLUMNS)


def fact_trackplays(events: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Play fact rows over all given events, so plays across midnight pair up."""
    return fact_rows_from_plays(play_durations(events), users, tracks)


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
DEDUP_TRACKS_CTE = TRACK_DIMENSION_CTE.replace("dim_tracks AS (", "all_tracks AS (", 1) + """,
dim_tracks AS (
    SELECT * FROM all_tracks
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY track_dim_id) = 1
)"""

def facts_cte(source: str = "user_events", scope: str = "",
              tracks_cte: str = TRACK_DIMENSION_CTE) -> str:
    """``WITH`` clause ending in ``facts``: play facts over ``source`` paired within ``scope``."""
    scope_key = f"p.{scope}, " if scope else ""
    return f"""WITH {marked_events_cte(source, scope)}, {USER_KEYS_CTE}, {tracks_cte},
facts AS (
    SELECT {scope_key}u.user_dim_id, t.track_dim_id, p.play_duration_ms,
           CAST(strftime(timezone('UTC', p.play_start_ts), '%Y%m%d') AS INTEGER)
               AS play_start_date_dim_id
    FROM plays p
    LEFT JOIN user_keys u ON p.user_id = u.user_id
    JOIN dim_tracks t ON p.track_id = t.track_id
)"""


FACTS_CTE = facts_cte()
FACT_TRACKPLAYS_SQL = FACTS_CTE + "\nSELECT * FROM facts"
DATED_FACTS_SQL = FACTS_CTE + "\nSELECT * FROM facts WHERE play_start_date_dim_id IS NOT NULL"
FACT_TRACKPLAYS_UNIQUE_TRACKS_SQL = (
    facts_cte(tracks_cte=DEDUP_TRACKS_CTE) + "\nSELECT * FROM facts")

DATE_KEY_SQL = f"""WITH {MARKED_EVENTS_CTE}
SELECT user_id, track_id, play_duration_ms,
       CAST(strftime(timezone('UTC', play_start_ts), '%Y%m%d') AS INTEGER) AS play_start_date_dim_id
FROM plays"""

USER_KEY_LOOKUP_SQL = f"""WITH {MARKED_EVENTS_CTE}, {USER_KEYS_CTE}
SELECT u.user_dim_id, p.track_id, p.play_start_ts, p.play_duration_ms
FROM plays p LEFT JOIN user_keys u ON p.user_id = u.user_id"""

TRACK_KEY_LOOKUP_SQL = f"""WITH {MARKED_EVENTS_CTE}, {TRACK_DIMENSION_CTE}
SELECT p.user_id, t.track_dim_id, p.play_start_ts, p.play_duration_ms
FROM plays p JOIN dim_tracks t ON p.track_id = t.track_id"""
