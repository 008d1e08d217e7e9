"""Match every row to the nearest earlier or later row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import MICROS_PER_DAY, date_of_parts, floor_millis
from listenlake.functions.rules import parse_run_date

BUILD_JOBS = ("daily_run", "daily_transform")


def nearest_row(rows: DataFrame, others: DataFrame, key: str, time: str, tie: str, later: bool, match: str,
                bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``match``: of ``others`` with the same ``key``, the last before the row, or the first at or after it.

    Both tables need ``key`` and the timestamp ``time``, ``others`` also ``tie``,
    which orders rows of equal time. ``later`` chooses the direction. ``match`` is
    the other row as a struct, or NULL without one; a NULL key or time matches
    nothing. The tables are merged in order of time, one time bucket of a key after
    another, and what a bucket lacks comes from the nearest bucket that has a match.
    So work grows with both tables, and a busy key is spread over its buckets.
    """
    others = others.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    bucket = F.floor(F.unix_micros(time) / F.lit(bucket_micros)).alias("_bucket")
    merged = rows.select(F.col(key).alias("_key"), bucket, F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row")).unionByName(
        others.select(F.col(key).alias("_key"), bucket, F.col(time).alias("_time"), F.col(tie).alias("_tie"), F.struct(*others.columns).alias("_match")),
        allowMissingColumns=True)

    def order(*names: str):
        return [F.col(name).desc() if later else F.col(name).asc() for name in names]

    # At equal times a later match comes first and an earlier one last, so only the former counts.
    is_row = F.col("_row").isNotNull()
    before = Window.unboundedPreceding
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy(*order("_time"), is_row if later else ~is_row, *order("_tie")).rowsBetween(before, 0)
    found = merged.withColumn("_found", F.last("_match", ignorenulls=True).over(in_bucket)).where(is_row)
    pick = F.min_by if later else F.max_by
    edges = merged.groupBy("_key", "_bucket").agg(pick("_match", F.when(~is_row, F.struct("_time", "_tie"))).alias("_edge"))
    by_bucket = Window.partitionBy("_key").orderBy(*order("_bucket")).rowsBetween(before, -1)
    carried = edges.select("_key", "_bucket", F.last("_edge", ignorenulls=True).over(by_bucket).alias("_carried"))
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    return (found.join(carried, ["_key", "_bucket"], "left")
            .select("_row.*", F.when(known, F.coalesce("_found", "_carried")).alias(match)))


def landed_file_builds(landing_log: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Every landed file with the fact build that took it in and the last one that it missed.

    A build is a requested daily job with a real date typed yyyy-MM-dd. ``run_id`` is
    the first build of the file's day at or after it landed, ``missed_run_id`` the
    last one before, ``wait_ms`` the time until the former.
    """
    builds = run_dates.where(F.col("job").isin(*BUILD_JOBS)).select(
        parse_run_date(F.col("data_date")).alias("lake_date"), F.col("requested_at").alias("landed_at"), "run_id")
    files = landing_log.select("file_id", date_of_parts("event_year", "event_month", "event_day").alias("lake_date"), "row_count", "landed_at")
    missed = nearest_row(files, builds, "lake_date", "landed_at", "run_id", False, "missed")
    taken = nearest_row(missed, builds, "lake_date", "landed_at", "run_id", True, "taken")
    return taken.select("file_id", "lake_date", "row_count", "landed_at", F.col("missed.run_id").alias("missed_run_id"),
                        F.col("taken.run_id").alias("run_id"),
                        (floor_millis(F.col("taken.landed_at")) - floor_millis(F.col("landed_at"))).alias("wait_ms"))


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
LANDED_FILE_BUILDS_SQL = """
WITH builds AS (
    SELECT TRY_CAST(data_date AS DATE) AS lake_date, requested_at, run_id FROM run_dates
    WHERE job IN ('daily_run', 'daily_transform') AND regexp_full_match(data_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), files AS (
    SELECT *, TRY_CAST(printf('%04d-%02d-%02d', event_year, event_month, event_day) AS DATE) AS lake_date FROM landing_log
)
SELECT f.file_id, f.lake_date, f.row_count, f.landed_at,
       (SELECT run_id FROM builds b WHERE b.lake_date = f.lake_date AND requested_at < landed_at ORDER BY requested_at DESC, run_id DESC LIMIT 1),
       (SELECT run_id FROM builds b WHERE b.lake_date = f.lake_date AND requested_at >= landed_at ORDER BY requested_at, run_id LIMIT 1),
       (SELECT min(epoch_us(requested_at) // 1000) FROM builds b WHERE b.lake_date = f.lake_date AND requested_at >= landed_at)
           - epoch_us(f.landed_at) // 1000
FROM files f"""
