"""The event lake: parquet partitioned by event_year / event_month / event_day.

Partition values are the UTC date of ``event_time`` and are written without zero
padding (``event_month=3``). Reads use the declared schema, so a lake folder
never needs schema inference, and filters on the partition columns prune
folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import utc_date
from listenlake.operators.quality import validate_events
from listenlake.schemas import EVENT_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS


class MissingLakeDay(RuntimeError):
    """Raised when a requested lake day holds no rows."""


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake folder with the fixed ten-column schema."""
    return spark.read.schema(LAKE_SCHEMA).parquet(path)


def day_filter(day: str | dt.date) -> F.Column:
    d = as_date(day)
    return ((F.col("event_year") == d.year) & (F.col("event_month") == d.month)
            & (F.col("event_day") == d.day))


def scan_day(lake: DataFrame, day: str | dt.date, must_exist: bool = True) -> DataFrame:
    """The seven event columns of one lake day, chosen by partition values.

    A row stored under the day counts even if its event time falls on another
    date. An empty day raises :class:`MissingLakeDay` (checked with a one-row
    probe of the pruned partition), so a mistyped date cannot pass as "no data".
    """
    rows = lake.where(day_filter(day)).select(*EVENT_COLUMNS)
    if must_exist and not rows.take(1):
        raise MissingLakeDay(f"lake day {as_date(day)} holds no rows")
    return rows


def with_partition_columns(events: DataFrame) -> DataFrame:
    """The seven event columns plus partition values from the UTC date of event_ts."""
    d = utc_date("event_ts")
    return events.select(*EVENT_COLUMNS, F.year(d).alias("event_year"),
                         F.month(d).alias("event_month"), F.dayofmonth(d).alias("event_day"))


def _writer(events: DataFrame):
    # REBALANCE clusters each day's rows into few files, while adaptive execution
    # splits a day that is larger than the advisory partition size over tasks.
    return (with_partition_columns(events)
            .hint("rebalance", *PARTITION_COLUMNS)
            .write.partitionBy(*PARTITION_COLUMNS))


def append_events(events: DataFrame, path: str) -> None:
    """Append events to the lake; existing rows are never removed."""
    _writer(events).mode("append").parquet(path)


def replace_day(events: DataFrame, path: str, day: str | dt.date) -> None:
    """Make lake day ``day`` hold exactly the given events of that UTC date.

    Only that day's folder is rewritten (an empty input leaves it empty); every
    other day is untouched, so rerunning a day replaces rather than doubles it.
    """
    d = as_date(day)
    rows = with_partition_columns(events).where(day_filter(d)).select(*EVENT_COLUMNS)
    leaf = f"{path.rstrip('/')}/event_year={d.year}/event_month={d.month}/event_day={d.day}"
    rows.hint("rebalance").write.mode("overwrite").parquet(leaf)


def lake_rows(lake: DataFrame) -> DataFrame:
    """The lake's ten columns in their declared order."""
    return lake.select(*LAKE_COLUMNS)


def copy_lake(rows: DataFrame, path: str) -> None:
    """Append lake rows to another lake folder keeping their stored partition values."""
    (rows.select(*LAKE_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path))


def load_validated(events: DataFrame, lake_path: str, quarantine_path: str,
                   strict: bool = False) -> None:
    """Append valid events to the lake and rejected ones, with their reason, to quarantine.

    Validation is a per-row expression, so each of the two writes re-reads the
    input instead of holding it; every input row lands in exactly one place.
    """
    judged = validate_events(events, strict=strict)
    append_events(judged.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS), lake_path)
    (judged.where(F.col("reject_reason").isNotNull())
     .write.mode("append").parquet(quarantine_path))


# Expected-result SQL (DuckDB, over a ``user_events`` view) used by the tests.
LAKE_ROWS_CTE = """
lake_rows AS (
    SELECT event_id, event_ts, event_name, ipv4, user_id, user_agent, track_id,
           CAST(year(CAST(timezone('UTC', event_ts) AS DATE)) AS INTEGER) AS event_year,
           CAST(month(CAST(timezone('UTC', event_ts) AS DATE)) AS INTEGER) AS event_month,
           CAST(day(CAST(timezone('UTC', event_ts) AS DATE)) AS INTEGER) AS event_day
    FROM user_events
)"""

LAKE_APPEND_SQL = f"WITH {LAKE_ROWS_CTE} SELECT * FROM lake_rows"

VALIDATED_LAKE_LOAD_SQL = f"""WITH {LAKE_ROWS_CTE}
SELECT * FROM lake_rows
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND event_name IS NOT NULL
  AND ipv4 IS NOT NULL AND user_id IS NOT NULL AND user_agent IS NOT NULL AND track_id IS NOT NULL
  AND regexp_full_match(user_id, '[0-9a-fA-F]{{22}}') AND event_name IN ('play', 'stop')"""

LAKE_DAY_SCAN_SQL = """
SELECT event_id, event_ts, event_name, ipv4, user_id, user_agent, track_id
FROM user_events WHERE event_year = 2024 AND event_month = 3 AND event_day = 15"""
