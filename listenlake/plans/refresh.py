"""Merge new rows into dimensions that stored facts already point to, so keys never change.

A merge writes the whole new table to a folder of its own and then lets the
catalog point there. That switch is one step: a merge that fails leaves the old
rows in place, and readers see either the old table or the new one. The old folder
stays behind for a later clean-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.dimensions import TRACK_DIMENSION_CTE, USER_KEY_ORDER, USER_KEYS_CTE
from listenlake.operators.keys import dense_ordered_keys
from listenlake.operators.responses import TRACK_DETAILS_SQL
from listenlake.sources.warehouse import typed_for

PROFILE_TO_DIMENSION = {"username": "username", "name": "name", "sex": "sex", "address": "address", "mail": "email",
                        "birthdate": "birth_date"}


def swap_table(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace the rows of an unpartitioned ``table`` in one step, matching columns by name with casts."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    folder = f"{about.data_type.rstrip('/').split('__')[0]}__{uuid.uuid4().hex[:12]}"
    typed_for(spark, rows, table).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def with_new_members(dimension: DataFrame, ids: DataFrame, id_column: str, key: str) -> DataFrame:
    """``dimension`` and a row for every id in ``ids`` that it lacks, all other columns NULL.

    New keys follow the highest one without gaps, in code-point order of the id.
    NULL ids are left out; ids are compared exactly.
    """
    new = ids.select(id_column).where(F.col(id_column).isNotNull()).distinct().join(dimension.select(id_column), id_column, "left_anti")
    highest = dimension.agg(F.coalesce(F.max(key), F.lit(0)).alias("_highest"))
    keyed = dense_ordered_keys(new, [id_column], "_place").crossJoin(F.broadcast(highest))
    return dimension.unionByName(keyed.select(id_column, (F.col("_highest") + F.col("_place")).alias(key)), allowMissingColumns=True)


def merge_listeners(spark: SparkSession, events: DataFrame, database: str = "dwh") -> None:
    """Give every listener in ``events`` a row of dim_users, so that facts can be stored before a profile comes."""
    table = f"{database}.dim_users"
    swap_table(spark, with_new_members(spark.table(table), events, "user_id", "user_dim_id"), table)


def merge_profiles(spark: SparkSession, profiles: DataFrame, database: str = "dwh") -> None:
    """Bring dim_users up to date from delivered profiles; every listener keeps the key they have.

    Of several profiles of a ``user_id`` the first by name counts, then by the other
    columns, NULL first. Listeners without a profile stay as they are, and new ones
    get new keys. Merging the same profiles again changes nothing.
    """
    table = f"{database}.dim_users"
    merged = with_new_members(spark.table(table), profiles, "user_id", "user_dim_id")
    chosen = (profiles.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_id"))
              .agg(F.min(F.struct(*[name for name in USER_KEY_ORDER if name != "user_id"])).alias("_profile")))
    joined = merged.join(chosen, F.col("user_id") == F.col("_id"), "left")
    delivered = {column: F.when(F.col("_id").isNotNull(), F.col(f"_profile.{name}")).otherwise(F.col(column)).alias(column)
                 for name, column in PROFILE_TO_DIMENSION.items()}
    swap_table(spark, joined.select(*[delivered.get(name, F.col(name)) for name in merged.columns]), table)


def merge_track_details(spark: SparkSession, details: DataFrame, database: str = "dwh") -> None:
    """Bring names and durations of dim_tracks up to date from track look-ups; every row keeps its key.

    ``details`` has ``request_id``, ``item_pos``, ``track_id``, ``track_name`` and
    ``duration_ms``. The latest request counts, and within it the last place. Its
    values go to every row of the track, except that NULL keeps the old one. A track
    not yet known gets one new row.
    """
    table = f"{database}.dim_tracks"
    merged = with_new_members(spark.table(table), details, "track_id", "track_dim_id")
    newest = (details.where(F.col("track_id").isNotNull()).groupBy(F.col("track_id").alias("_id"))
              .agg(F.max(F.struct("request_id", "item_pos", "track_name", "duration_ms")).alias("_new")))
    joined = merged.join(newest, F.col("track_id") == F.col("_id"), "left")
    updated = {name: F.coalesce(f"_new.{name}", name).alias(name) for name in ("track_name", "duration_ms")}
    swap_table(spark, joined.select(*[updated.get(name, F.col(name)) for name in merged.columns]), table)


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
USER_DIMENSION_REFRESH_SQL = f"""
WITH {USER_KEYS_CTE}, profile AS (
    SELECT * FROM user_keys QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_dim_id) = 1
), known AS (
    SELECT user_id, 0 AS late FROM user_events WHERE user_id IS NOT NULL
    UNION SELECT user_id, 1 FROM user_profiles
), members AS (
    SELECT user_id, row_number() OVER (ORDER BY min(late), user_id) AS user_dim_id FROM known GROUP BY user_id
)
SELECT m.user_dim_id, m.user_id, username, name, sex, address, mail AS email, birthdate AS birth_date
FROM members m LEFT JOIN profile USING (user_id)"""

CATALOGUE_REFRESH_SQL = f"""
WITH {TRACK_DIMENSION_CTE}, details AS (
    SELECT * FROM ({TRACK_DETAILS_SQL}) WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY request_id DESC, item_pos DESC) = 1
)
SELECT t.track_dim_id, t.track_id, coalesce(d.track_name, t.track_name) AS track_name, t.artists, t.album_name, t.track_genre,
       coalesce(d.duration_ms, t.duration_ms) AS duration_ms
FROM dim_tracks t LEFT JOIN details d USING (track_id)
UNION ALL
SELECT (SELECT coalesce(max(track_dim_id), 0) FROM dim_tracks) + row_number() OVER (ORDER BY track_id), track_id, track_name,
       NULL, NULL, NULL, duration_ms
FROM details WHERE track_id NOT IN (SELECT track_id FROM dim_tracks)"""
