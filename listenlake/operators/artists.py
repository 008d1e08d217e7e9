"""The year in review by artist: totals, top track, biggest day, and each listener's place among the fans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import utc_date
from listenlake.operators.facts import DEDUP_TRACKS_CTE
from listenlake.operators.plays import MARKED_EVENTS_CTE
from listenlake.operators.ranks import rank_in_groups


def credited_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """A row for each play and artist of its track: ``artist``, ``year``, ``play_date``, ``user_id``, ``track_id``, ``ms``.

    ``tracks`` is a track dimension with one row for each track id. Plays without a
    start or of unknown tracks are left out; a play counts in full for every
    distinct artist that is not empty, and an unknown length counts as 0.
    """
    artists = tracks.select("track_id", F.explode(F.array_distinct(F.filter("artists", lambda name: name != ""))).alias("artist"))
    date = utc_date("play_start_ts")
    dated = plays.where(F.col("play_start_ts").isNotNull()).select(
        "user_id", "track_id", date.alias("play_date"), F.year(date).alias("year"), F.coalesce("play_duration_ms", F.lit(0)).alias("ms"))
    return dated.join(artists, "track_id").where(F.col("artist").isNotNull())


def artist_year_in_review(credited: DataFrame) -> DataFrame:
    """Per artist and year: plays, time, listeners, most-played track and day with the most listeners.

    The plays are read once and summed at three levels together: by track, by
    listener, and by day and listener. What is left is small enough to sum again.
    Ties go to the lowest track id and the earliest day.
    """
    keys = ["artist", "year"]
    columns = [*keys, "track_id", "play_date", "user_id"]
    levels = credited.groupingSets([[*keys, "track_id"], [*keys, "user_id"], [*keys, "play_date", "user_id"]], *columns).agg(
        F.when(F.grouping("track_id") == 0, "track").when(F.grouping("play_date") == 0, "day").otherwise("listener").alias("level"),
        F.count(F.lit(1)).alias("plays"), F.sum("ms").alias("ms"))
    by_track, by_listener, by_day = (F.col("level") == level for level in ("track", "listener", "day"))
    days = levels.groupBy(*keys, "level", "play_date").agg(
        F.sum("plays").alias("plays"), F.sum("ms").alias("ms"), F.count("user_id").alias("listeners"),
        F.min(F.when(by_track, F.struct((-F.col("ms")).alias("less"), "track_id"))).alias("track"))
    return days.groupBy(*keys).agg(
        F.sum(F.when(by_listener, F.col("plays"))).alias("play_count"), F.sum(F.when(by_listener, F.col("ms"))).alias("total_play_ms"),
        F.sum(F.when(by_listener, F.col("listeners"))).alias("listeners"), F.min("track")["track_id"].alias("top_track_id"),
        F.min(F.when(by_day, F.struct((-F.col("listeners")).alias("less"), "play_date")))["play_date"].alias("peak_date"))


def artist_fan_rank(credited: DataFrame) -> DataFrame:
    """Each listener's favourite artist of a year and their place among all its listeners by time.

    A favourite is the artist with the listener's longest time, the first by code
    point on a tie. Equal times share a place. Plays without a listener are left out.
    """
    times = credited.where(F.col("user_id").isNotNull()).groupBy("artist", "year", "user_id").agg(F.sum("ms").alias("total_play_ms"))
    placed = rank_in_groups(times, ["artist", "year"], "total_play_ms", "place")
    listeners = placed.groupBy("artist", "year").agg(F.count(F.lit(1)).alias("listeners"))
    favourite = placed.groupBy("user_id", "year").agg(
        F.min(F.struct((-F.col("total_play_ms")).alias("less"), "artist", "place")).alias("best"))
    return (favourite.select("user_id", "year", "best.artist", (-F.col("best.less")).alias("total_play_ms"), F.col("best.place").cast("bigint").alias("place"))
            .join(listeners, ["artist", "year"])
            .select("user_id", "year", "artist", "total_play_ms", "place", "listeners",
                    (F.lit(100) * F.col("place") / F.col("listeners")).alias("top_percent")))


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
CREDITED_PLAYS_CTE = f"""{MARKED_EVENTS_CTE}, {DEDUP_TRACKS_CTE}, credited AS (
    SELECT a.artist, CAST(timezone('UTC', p.play_start_ts) AS DATE) AS play_date,
           CAST(year(timezone('UTC', p.play_start_ts)) AS INTEGER) AS year, p.user_id, p.track_id, coalesce(p.play_duration_ms, 0) AS ms
    FROM plays p JOIN (SELECT track_id, unnest(list_distinct(artists)) AS artist FROM dim_tracks) a USING (track_id)
    WHERE p.play_start_ts IS NOT NULL AND a.artist <> ''
)"""

ARTIST_YEAR_IN_REVIEW_SQL = f"""WITH {CREDITED_PLAYS_CTE}, top_track AS (
    SELECT artist, year, track_id FROM credited GROUP BY artist, year, track_id
    QUALIFY row_number() OVER (PARTITION BY artist, year ORDER BY sum(ms) DESC, track_id) = 1
), peak AS (
    SELECT artist, year, play_date FROM credited GROUP BY artist, year, play_date
    QUALIFY row_number() OVER (PARTITION BY artist, year ORDER BY count(DISTINCT user_id) DESC, play_date) = 1
)
SELECT artist, year, count(*) AS play_count, CAST(sum(ms) AS BIGINT) AS total_play_ms, count(DISTINCT user_id) AS listeners,
       any_value(top_track.track_id) AS top_track_id, any_value(peak.play_date) AS peak_date
FROM credited JOIN top_track USING (artist, year) JOIN peak USING (artist, year)
GROUP BY artist, year"""

ARTIST_FAN_RANK_SQL = f"""WITH {CREDITED_PLAYS_CTE}, fans AS (
    SELECT artist, year, user_id, CAST(sum(ms) AS BIGINT) AS total_play_ms FROM credited WHERE user_id IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, rank() OVER (PARTITION BY artist, year ORDER BY total_play_ms DESC) AS place,
           count(*) OVER (PARTITION BY artist, year) AS listeners
    FROM fans
)
SELECT user_id, year, artist, total_play_ms, place, listeners, 100 * place / listeners AS top_percent
FROM placed
QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY total_play_ms DESC, artist) = 1"""
