"""Track, user and calendar dimensions, the shared track pool and daily user draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.draws import keep_with_probability
from listenlake.functions.timefuncs import date_key_of_date, utc_date
from listenlake.operators.keys import dense_ordered_keys

TRACK_DIM_COLUMNS = ["track_dim_id", "track_id", "track_name", "artists", "album_name",
                     "track_genre", "duration_ms"]
USER_DIM_COLUMNS = ["user_dim_id", "user_id", "username", "name", "sex", "address",
                    "email", "birth_date", "track_ids"]
# Profile order that decides user keys: name first, every column as a tie-break.
USER_KEY_ORDER = ["name", "user_id", "address", "mail", "username", "sex", "birthdate"]

CALENDAR_START = "2018-01-01"
CALENDAR_END = "2028-01-01"


def track_dimension(raw_tracks: DataFrame) -> DataFrame:
    """One row per catalogue row; key = row id + 1, artists split on ';'.

    The first column is the row id, whatever its name. Nothing is trimmed,
    filtered or de-duplicated; empty artist pieces are kept.
    """
    row_id = raw_tracks.columns[0]
    return raw_tracks.select(
        (F.col(row_id) + 1).cast("bigint").alias("track_dim_id"),
        "track_id", "track_name",
        F.split(F.col("artists"), ";").alias("artists"),
        "album_name", "track_genre", F.col("duration_ms").cast("int").alias("duration_ms"))


def track_dimension_dedup(track_dim: DataFrame) -> DataFrame:
    """Keep the lowest-key row of each track_id, so repeated ids do not multiply plays."""
    rest = [c for c in TRACK_DIM_COLUMNS if c not in ("track_id",)]
    best = track_dim.groupBy("track_id").agg(F.min(F.struct(*rest)).alias("_row"))
    return best.select(*[F.col("_row." + c).alias(c) if c != "track_id" else F.col(c)
                         for c in TRACK_DIM_COLUMNS])


def catalogue_duplicates(raw_tracks: DataFrame) -> DataFrame:
    """Track ids listed in two or more catalogue rows, with count, first row and genres."""
    row_id = raw_tracks.columns[0]
    return (raw_tracks.groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min(F.col(row_id)).cast("bigint").alias("first_row_index"),
                 F.sort_array(F.collect_set("track_genre")).alias("genres"))
            .where(F.col("row_count") >= 2))


def user_keys(profiles: DataFrame) -> DataFrame:
    """Profiles with ``user_dim_id``: gap-free 1..N in ascending name order."""
    return dense_ordered_keys(profiles.select(*USER_KEY_ORDER), USER_KEY_ORDER, "user_dim_id",
                              spread_by=["user_id", "name"])


def track_pool(track_dim: DataFrame, fraction: float = 0.0005, seed: int = 0) -> DataFrame:
    """One row: the sorted track ids of a repeatable random share of catalogue rows.

    Each row is drawn independently with probability ``fraction`` from a hash of
    the seed and its key, so the draw ignores partitioning. Repeats are kept.
    """
    drawn = track_dim.where(keep_with_probability(fraction, seed, "track_pool", "track_dim_id"))
    pool = F.sort_array(F.collect_list("track_id"))
    return drawn.agg(pool.alias("track_ids"))


def user_dimension(profiles: DataFrame, pool: DataFrame) -> DataFrame:
    """User dimension: keys by name order, renamed columns and the shared track pool.

    ``pool`` is the one-row output of :func:`track_pool`; being a global
    aggregate it has exactly one row, so broadcasting it is bounded.
    """
    keyed = user_keys(profiles)
    return (keyed.crossJoin(F.broadcast(pool))
            .select("user_dim_id", "user_id", "username", "name", "sex", "address",
                    F.col("mail").alias("email"), F.col("birthdate").alias("birth_date"),
                    F.coalesce(F.col("track_ids"), F.array().cast("array<string>"))
                    .alias("track_ids")))


def active_users(user_dim: DataFrame, data_date: str | dt.date, fraction: float = 0.1,
                 seed: int = 0) -> DataFrame:
    """The day's active listeners: a repeatable draw of ``fraction`` of the dimension."""
    day = str(data_date)
    return (user_dim.where(keep_with_probability(fraction, seed, "active_users:" + day,
                                                 "user_dim_id"))
            .select("user_id", "track_ids"))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_dimension(spark: SparkSession, start: str | dt.date = CALENDAR_START,
                   end: str | dt.date = CALENDAR_END, events: DataFrame | None = None) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive, widened to cover event dates.

    Keys are yyyyMMdd; week_of_year is the ISO week and day_of_week runs from
    1 (Sunday) to 7 (Saturday). The span holds one row per day and is generated
    from a single bounded range row.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise ValueError("calendar start must not be after its end")
    if events is None:
        bounds = spark.range(1).select(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
    else:
        d = utc_date(F.col("event_ts"))
        bounds = events.agg(F.least(F.lit(lo), F.min(d)).alias("lo"),
                            F.greatest(F.lit(hi), F.max(d)).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
                         .alias("full_date"))
    return days.select(
        date_key_of_date("full_date").alias("date_dim_id"), "full_date",
        F.year("full_date").cast("smallint").alias("year"),
        F.month("full_date").cast("tinyint").alias("month"),
        F.dayofmonth("full_date").cast("tinyint").alias("day"),
        F.weekofyear("full_date").cast("tinyint").alias("week_of_year"),
        F.dayofweek("full_date").cast("tinyint").alias("day_of_week"))


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
TRACK_DIMENSION_CTE = """
dim_tracks AS (
    SELECT row_index + 1 AS track_dim_id, track_id, track_name,
           string_split(artists, ';') AS artists, album_name, track_genre, duration_ms
    FROM raw_tracks
)"""

USER_KEYS_CTE = """
user_keys AS (
    SELECT *, row_number() OVER (
        ORDER BY name NULLS FIRST, user_id NULLS FIRST, address NULLS FIRST, mail NULLS FIRST,
                 username NULLS FIRST, sex NULLS FIRST, birthdate NULLS FIRST) AS user_dim_id
    FROM user_profiles
)"""

CALENDAR_CTE = """
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_dim_id, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS TINYINT) AS month,
           CAST(day(d) AS TINYINT) AS day, CAST(weekofyear(d) AS TINYINT) AS week_of_year,
           CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week
    FROM generate_series(DATE '2018-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS s(d)
)"""

TRACK_DIMENSION_SQL = f"WITH {TRACK_DIMENSION_CTE} SELECT * FROM dim_tracks"

TRACK_DIMENSION_DEDUP_SQL = f"""WITH {TRACK_DIMENSION_CTE}
SELECT * FROM dim_tracks
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY track_dim_id) = 1"""

SURROGATE_KEYS_SQL = f"WITH {USER_KEYS_CTE} SELECT user_dim_id, user_id, name FROM user_keys"

DATE_DIMENSION_SQL = """
WITH bounds AS (
    SELECT least(DATE '2018-01-01', min(CAST(timezone('UTC', event_ts) AS DATE))) AS lo,
           greatest(DATE '2028-01-01', max(CAST(timezone('UTC', event_ts) AS DATE))) AS hi
    FROM user_events
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_dim_id, d AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS TINYINT) AS month,
       CAST(day(d) AS TINYINT) AS day, CAST(weekofyear(d) AS TINYINT) AS week_of_year,
       CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week
FROM days"""

CATALOGUE_DUPLICATES_SQL = """
SELECT track_id, count(*) AS row_count, min(row_index) AS first_row_index,
       list_sort(list_distinct(list(track_genre))) AS genres
FROM raw_tracks GROUP BY track_id HAVING count(*) >= 2"""
