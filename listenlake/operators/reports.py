"""Listening reports over play facts.

Facts are aggregated to (listener, item) totals before any dimension join, and
per-listener top-k lists use ``row_number() <= k``, which Spark turns into a
map-side group limit ahead of the shuffle, so a listener with a huge history
still ships only k candidates per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.dimensions import CALENDAR_CTE
from listenlake.operators.facts import FACTS_CTE

_WS_TRIM = r"^\s+|\s+$"


def dated_facts(facts: DataFrame) -> DataFrame:
    """Facts with a date key (the rows a fact table stores)."""
    return facts.where(F.col("play_start_date_dim_id").isNotNull())


def _total_ms() -> F.Column:
    return F.coalesce(F.sum("play_duration_ms"), F.lit(0).cast("bigint"))


def top_k(totals: DataFrame, group: Sequence[str], item: str, value: str, k: int) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``value`` descending, then ``item`` ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(item).asc())
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*group, "rank", item, value))


def user_listening_totals(facts: DataFrame) -> DataFrame:
    """Per listener and year: plays, milliseconds, distinct tracks."""
    f = dated_facts(facts).where(F.col("user_dim_id").isNotNull())
    return (f.withColumn("year", (F.col("play_start_date_dim_id") / 10000).cast("int"))
            .groupBy("user_dim_id", "year")
            .agg(F.count(F.lit(1)).alias("play_count"), _total_ms().alias("total_play_ms"),
                 F.countDistinct("track_dim_id").alias("distinct_tracks")))


def _user_track_totals(facts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    f = dated_facts(facts).where(F.col("user_dim_id").isNotNull()
                                 & F.col("track_dim_id").isNotNull())
    return f.groupBy("user_dim_id", *extra, "track_dim_id").agg(_total_ms().alias("total_play_ms"))


def top_tracks_per_user(facts: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's k most-played track keys by total milliseconds."""
    return top_k(_user_track_totals(facts), ["user_dim_id"], "track_dim_id", "total_play_ms", k)


def _artist_totals(track_totals: DataFrame, tracks: DataFrame, group: Sequence[str]) -> DataFrame:
    artists = tracks.select(
        "track_dim_id",
        F.filter(F.array_distinct("artists"), lambda a: a != "").alias("_artists"))
    credited = (track_totals.join(artists, "track_dim_id")
                .select(*group, F.explode("_artists").alias("artist"), "total_play_ms"))
    return credited.groupBy(*group, "artist").agg(F.sum("total_play_ms").alias("total_play_ms"))


def top_artists_per_user(facts: DataFrame, tracks: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's k most-played artists; every artist of a track gets its full time."""
    totals = _artist_totals(_user_track_totals(facts), tracks, ["user_dim_id"])
    return top_k(totals, ["user_dim_id"], "artist", "total_play_ms", k)


def normalised_genre(col: str = "track_genre") -> F.Column:
    """Genre label without surrounding white space, lower case; NULL when empty."""
    g = F.lower(F.regexp_replace(F.col(col), _WS_TRIM, ""))
    return F.when(g != "", g)


def _genre_totals(track_totals: DataFrame, tracks: DataFrame, group: Sequence[str]) -> DataFrame:
    genres = tracks.select("track_dim_id", normalised_genre().alias("genre"))
    credited = (track_totals.join(genres, "track_dim_id")
                .where(F.col("genre").isNotNull()))
    return credited.groupBy(*group, "genre").agg(F.sum("total_play_ms").alias("total_play_ms"))


def top_genres_per_user(facts: DataFrame, tracks: DataFrame, k: int = 3) -> DataFrame:
    """Each listener's k most-played genres, labels compared case- and space-insensitively."""
    totals = _genre_totals(_user_track_totals(facts), tracks, ["user_dim_id"])
    return top_k(totals, ["user_dim_id"], "genre", "total_play_ms", k)


def listening_by_weekday(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Plays, time and listeners per day of week (1 = Sunday) via the calendar.

    The calendar is one row per day of a fixed span, so it is broadcast.
    """
    cal = calendar.select(F.col("date_dim_id"), F.col("day_of_week").cast("int"))
    f = dated_facts(facts)
    joined = f.join(F.broadcast(cal), f["play_start_date_dim_id"] == cal["date_dim_id"])
    return (joined.groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.sum("play_duration_ms").alias("total_play_ms"),
                 F.countDistinct("user_dim_id").alias("distinct_listeners")))


def track_daily_listeners(facts: DataFrame) -> DataFrame:
    """Exact plays, time and distinct listeners per track and day."""
    f = dated_facts(facts).where(F.col("track_dim_id").isNotNull())
    return (f.groupBy("track_dim_id", "play_start_date_dim_id")
            .agg(F.count(F.lit(1)).alias("play_count"), _total_ms().alias("total_play_ms"),
                 F.countDistinct("user_dim_id").alias("listeners")))


def approx_track_daily_listeners(facts: DataFrame, precision: int = 12) -> DataFrame:
    """Plays per track and day with a HyperLogLog sketch's estimate of distinct listeners.

    Fixed-size sketches per group merge map-side, so memory does not grow with
    the number of listeners; 2 ** ``precision`` registers keep small groups exact
    to about one listener. A group without known listeners counts 0.
    """
    f = dated_facts(facts).where(F.col("track_dim_id").isNotNull())
    return (f.groupBy("track_dim_id", "play_start_date_dim_id")
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_dim_id", F.lit(precision))),
                            F.lit(0)).cast("bigint").alias("approx_listeners")))


def approx_play_duration_quantiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per track: plays and approximate median and 95th percentile of play length.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    n / accuracy) and merges it map-side.
    """
    f = facts.where(F.col("track_dim_id").isNotNull() & F.col("play_duration_ms").isNotNull())
    q = F.percentile_approx("play_duration_ms", [0.5, 0.95], accuracy)
    return (f.groupBy("track_dim_id")
            .agg(F.count(F.lit(1)).alias("play_count"), q.alias("_q"))
            .select("track_dim_id", "play_count",
                    F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p95_ms")))


def year_in_review(facts: DataFrame, tracks: DataFrame, calendar: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Per listener and calendar year: totals plus favourite track, artist, genre, weekday.

    Ties go to the lowest key or name. Listeners without a profile key are left out.
    """
    f = dated_facts(facts).where(F.col("user_dim_id").isNotNull()).withColumn(
        "year", (F.col("play_start_date_dim_id") / 10000).cast("int"))
    group = ["user_dim_id", "year"]
    totals = (f.groupBy(*group)
              .agg(F.count(F.lit(1)).alias("play_count"), _total_ms().alias("total_play_ms"),
                   F.countDistinct("track_dim_id").alias("distinct_tracks"),
                   F.countDistinct("play_start_date_dim_id").alias("active_days"),
                   F.min("play_start_date_dim_id").alias("first_play_date_key"),
                   F.max("play_start_date_dim_id").alias("last_play_date_key")))
    track_totals = (f.where(F.col("track_dim_id").isNotNull())
                    .groupBy(*group, "track_dim_id").agg(_total_ms().alias("total_play_ms")))
    top_track = top_k(track_totals, group, "track_dim_id", "total_play_ms", 1).select(
        *group, F.col("track_dim_id").alias("top_track_dim_id"))
    top_artist = top_k(_artist_totals(track_totals, tracks, group), group, "artist",
                       "total_play_ms", 1).select(*group, F.col("artist").alias("top_artist"))
    top_genre = top_k(_genre_totals(track_totals, tracks, group), group, "genre",
                      "total_play_ms", 1).select(*group, F.col("genre").alias("top_genre"))
    cal = calendar.select("date_dim_id", F.col("day_of_week").cast("int"))
    day_totals = (f.join(F.broadcast(cal), f["play_start_date_dim_id"] == cal["date_dim_id"])
                  .groupBy(*group, "day_of_week").agg(_total_ms().alias("total_play_ms")))
    top_day = top_k(day_totals, group, "day_of_week", "total_play_ms", 1).select(
        *group, F.col("day_of_week").alias("top_day_of_week"))
    names = users.select("user_dim_id", "name")
    return (totals.join(top_track, group, "left").join(top_artist, group, "left")
            .join(top_genre, group, "left").join(top_day, group, "left")
            .join(names, "user_dim_id", "left")
            .select("user_dim_id", "name", "year", "play_count", "total_play_ms",
                    "distinct_tracks", "active_days", "first_play_date_key",
                    "last_play_date_key", "top_track_dim_id", "top_artist", "top_genre",
                    "top_day_of_week"))


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
_DATED = FACTS_CTE + """,
dated AS (SELECT * FROM facts WHERE play_start_date_dim_id IS NOT NULL)"""

USER_LISTENING_TOTALS_SQL = _DATED + """
SELECT user_dim_id, CAST(play_start_date_dim_id // 10000 AS INTEGER) AS year,
       count(*) AS play_count, CAST(coalesce(sum(play_duration_ms), 0) AS BIGINT) AS total_play_ms,
       count(DISTINCT track_dim_id) AS distinct_tracks
FROM dated WHERE user_dim_id IS NOT NULL GROUP BY ALL"""

TOP_TRACKS_PER_USER_SQL = _DATED + """,
totals AS (
    SELECT user_dim_id, track_dim_id, CAST(coalesce(sum(play_duration_ms), 0) AS BIGINT) AS total_play_ms
    FROM dated WHERE user_dim_id IS NOT NULL AND track_dim_id IS NOT NULL GROUP BY ALL
)
SELECT user_dim_id, CAST(rank AS INTEGER) AS rank, track_dim_id, total_play_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY user_dim_id
                                 ORDER BY total_play_ms DESC, track_dim_id) AS rank FROM totals)
WHERE rank <= 5"""

TOP_ARTISTS_PER_USER_SQL = _DATED + """,
credited AS (
    SELECT d.user_dim_id, a.artist, d.play_duration_ms
    FROM dated d JOIN dim_tracks t ON d.track_dim_id = t.track_dim_id,
         unnest(list_distinct(t.artists)) AS a(artist)
    WHERE d.user_dim_id IS NOT NULL AND a.artist <> ''
), totals AS (
    SELECT user_dim_id, artist, CAST(coalesce(sum(play_duration_ms), 0) AS BIGINT) AS total_play_ms
    FROM credited GROUP BY ALL
)
SELECT user_dim_id, CAST(rank AS INTEGER) AS rank, artist, total_play_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY user_dim_id
                                 ORDER BY total_play_ms DESC, artist) AS rank FROM totals)
WHERE rank <= 5"""

TOP_GENRES_PER_USER_SQL = _DATED + r""",
credited AS (
    SELECT d.user_dim_id, lower(regexp_replace(t.track_genre, '^\s+|\s+$', '', 'g')) AS genre,
           d.play_duration_ms
    FROM dated d JOIN dim_tracks t ON d.track_dim_id = t.track_dim_id
    WHERE d.user_dim_id IS NOT NULL
), totals AS (
    SELECT user_dim_id, genre, CAST(coalesce(sum(play_duration_ms), 0) AS BIGINT) AS total_play_ms
    FROM credited WHERE genre IS NOT NULL AND genre <> '' GROUP BY ALL
)
SELECT user_dim_id, CAST(rank AS INTEGER) AS rank, genre, total_play_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY user_dim_id
                                 ORDER BY total_play_ms DESC, genre) AS rank FROM totals)
WHERE rank <= 3"""

LISTENING_BY_WEEKDAY_SQL = _DATED + ", " + CALENDAR_CTE + """
SELECT CAST(c.day_of_week AS INTEGER) AS day_of_week, count(*) AS play_count,
       CAST(sum(d.play_duration_ms) AS BIGINT) AS total_play_ms,
       count(DISTINCT d.user_dim_id) AS distinct_listeners
FROM dated d JOIN calendar c ON d.play_start_date_dim_id = c.date_dim_id GROUP BY 1"""

TRACK_DAILY_LISTENERS_SQL = _DATED + """
SELECT track_dim_id, play_start_date_dim_id, count(*) AS play_count,
       CAST(coalesce(sum(play_duration_ms), 0) AS BIGINT) AS total_play_ms,
       count(DISTINCT user_dim_id) AS listeners
FROM dated WHERE track_dim_id IS NOT NULL GROUP BY ALL"""
