"""Declared schemas of the lake and the warehouse tables.

Ids are plain STRING columns (a fixed-width CHAR column pads short ids, which then
miss unpadded ids in joins) and the play duration is BIGINT, because one play can
last longer than the INT range of milliseconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = ["event_id", "event_ts", "event_name", "ipv4", "user_id",
                 "user_agent", "track_id"]
PARTITION_COLUMNS = ["event_year", "event_month", "event_day"]
LAKE_COLUMNS = EVENT_COLUMNS + PARTITION_COLUMNS

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("ipv4", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("track_id", T.StringType()),
])

LAKE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField(name, T.IntegerType()) for name in PARTITION_COLUMNS])

PROFILE_COLUMNS = ["user_id", "username", "name", "sex", "address", "mail", "birthdate"]

DIM_TRACKS_DDL = """
    track_dim_id BIGINT, track_id STRING, track_name STRING, artists ARRAY<STRING>,
    album_name STRING, track_genre STRING, duration_ms INT"""

DIM_USERS_DDL = """
    user_dim_id BIGINT, user_id STRING, username STRING, name STRING, sex STRING,
    address STRING, email STRING, birth_date DATE, track_ids ARRAY<STRING>"""

DIM_DATES_DDL = """
    date_dim_id INT, full_date DATE, year SMALLINT, month TINYINT, day TINYINT,
    week_of_year TINYINT, day_of_week TINYINT"""

FACT_DDL = """
    user_dim_id BIGINT, track_dim_id BIGINT, play_duration_ms BIGINT,
    play_start_date_dim_id INT"""

FACT_COLUMNS = ["user_dim_id", "track_dim_id", "play_duration_ms", "play_start_date_dim_id"]

WAREHOUSE_TABLES = {
    "dim_tracks": (DIM_TRACKS_DDL, None),
    "dim_users": (DIM_USERS_DDL, None),
    "dim_dates": (DIM_DATES_DDL, None),
    "fct_trackplays": (FACT_DDL, "play_start_date_dim_id"),
}
