"""Initial load: create the warehouse, then load the three dimensions whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlake.operators import dimensions
from listenlake.sources import warehouse

DIMENSIONS = ("dim_tracks", "dim_users", "dim_dates")


def load_dimensions(spark: SparkSession, raw_tracks: DataFrame, profiles: DataFrame,
                    database: str = "dwh", pool_fraction: float = 0.0005, seed: int = 0,
                    calendar_start: str = dimensions.CALENDAR_START,
                    calendar_end: str = dimensions.CALENDAR_END) -> None:
    """Replace dim_tracks, dim_users (pool drawn from the stored dim_tracks) and dim_dates."""
    warehouse.overwrite_dimension(spark, dimensions.track_dimension(raw_tracks),
                                  f"{database}.dim_tracks")
    pool = dimensions.track_pool(spark.table(f"{database}.dim_tracks"), pool_fraction, seed)
    warehouse.overwrite_dimension(spark, dimensions.user_dimension(profiles, pool),
                                  f"{database}.dim_users")
    warehouse.overwrite_dimension(
        spark, dimensions.date_dimension(spark, calendar_start, calendar_end),
        f"{database}.dim_dates")


def dimension_counts(spark: SparkSession, database: str = "dwh") -> DataFrame:
    """Row count of each dimension table, read back from the catalog."""
    parts = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast(T.LongType()))


def initial_load(spark: SparkSession, raw_tracks: DataFrame, profiles: DataFrame,
                 database: str = "dwh", location: str | None = None,
                 pool_fraction: float = 0.0005, seed: int = 0) -> DataFrame:
    """Create the warehouse if missing and load the dimensions; returns their row counts.

    The fact table is left as it is. Rerunning replaces the dimensions again, so
    counts never double.
    """
    warehouse.create_warehouse(spark, database, location)
    load_dimensions(spark, raw_tracks, profiles, database, pool_fraction, seed)
    return dimension_counts(spark, database)


# Expected-result SQL (DuckDB): dimension row counts after an initial load.
INITIAL_LOAD_SQL = """
SELECT 'dim_tracks' AS table_name, count(*) AS row_count FROM raw_tracks
UNION ALL SELECT 'dim_users', count(*) FROM user_profiles
UNION ALL SELECT 'dim_dates', 3653"""
