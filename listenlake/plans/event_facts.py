"""Load valid events once into an event-level fact table, and the others into quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import utc_date_key
from listenlake.operators.dimensions import TRACK_DIMENSION_CTE, USER_KEYS_CTE
from listenlake.operators.quality import EVENT_VALIDATION_SQL, validate_events
from listenlake.schemas import EVENT_COLUMNS

FACTS, QUARANTINE = "fct_user_events", "quarantine_user_events"
FACT_COLUMNS = ["event_id", "event_ts", "event_name", "user_id", "ipv4", "user_agent", "track_id", "event_date"]


def create_event_tables(spark: SparkSession, database: str = "dwh") -> None:
    """Create the fact table, partitioned by ``event_date``, and its quarantine if they are missing."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.{FACTS} (
        event_id STRING, event_ts TIMESTAMP, event_name STRING, user_id BIGINT, ipv4 STRING, user_agent STRING, track_id BIGINT,
        event_date INT) USING parquet PARTITIONED BY (event_date)""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.{QUARANTINE} (
        event_id STRING, event_ts TIMESTAMP, event_name STRING, ipv4 STRING, user_id STRING, user_agent STRING, track_id STRING,
        reject_reason STRING) USING parquet""")


def _lowest_key(dimension: DataFrame, id_column: str, key: str) -> DataFrame:
    return dimension.groupBy(F.col(id_column).alias("_id")).agg(F.min(key).alias("_key"))


def load_event_facts(spark: SparkSession, events: DataFrame, database: str = "dwh") -> None:
    """Add the events that neither table holds yet; each lands in exactly one of them.

    Copies of an event, in the input or from an earlier load, count once, so a load
    that was stopped or repeated only adds what is missing. Listener and track ids
    become the lowest key of their dimension row, or NULL for an unknown one.
    """
    create_event_tables(spark, database)
    judged = validate_events(events.select(*EVENT_COLUMNS)).dropDuplicates(["event_id"])
    valid = judged.where(F.col("reject_reason").isNull()).withColumn("event_date", utc_date_key("event_ts"))
    # An event's date follows from its time, so stored ids are only looked up under the same date.
    new = valid.join(spark.table(f"{database}.{FACTS}").select("event_id", "event_date"), ["event_id", "event_date"], "left_anti")
    for column, table, key in (("user_id", "dim_users", "user_dim_id"), ("track_id", "dim_tracks", "track_dim_id")):
        keys = _lowest_key(spark.table(f"{database}.{table}"), column, key)
        new = new.join(keys, F.col(column) == F.col("_id"), "left").withColumn(column, F.col("_key")).drop("_id", "_key")
    new.select(*FACT_COLUMNS).hint("rebalance", "event_date").write.insertInto(f"{database}.{FACTS}")
    stored = spark.table(f"{database}.{QUARANTINE}").select(F.col("event_id").alias("_stored"))
    rejected = judged.where(F.col("reject_reason").isNotNull()).join(stored, F.col("event_id").eqNullSafe(F.col("_stored")), "left_anti")
    rejected.select(*EVENT_COLUMNS, "reject_reason").hint("rebalance").write.insertInto(f"{database}.{QUARANTINE}")


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
FACT_USER_EVENTS_SQL = f"""
WITH {USER_KEYS_CTE}, {TRACK_DIMENSION_CTE}, judged AS ({EVENT_VALIDATION_SQL})
SELECT event_id, event_ts, event_name, (SELECT min(user_dim_id) FROM user_keys u WHERE u.user_id = j.user_id) AS user_id, ipv4,
       user_agent, (SELECT min(track_dim_id) FROM dim_tracks t WHERE t.track_id = j.track_id) AS track_id,
       CAST(strftime(timezone('UTC', event_ts), '%Y%m%d') AS INTEGER) AS event_date
FROM judged j WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id) = 1"""
