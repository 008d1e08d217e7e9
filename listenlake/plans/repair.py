"""Put an event lake in order: every event once, under its own UTC day, in few files.

Reruns, re-delivered files and wrong clocks leave events stored twice or under
another day, and small appends leave many small files. A repair rewrites only the
days that need it, in place:

1. a survey finds those days, and the days that their misplaced events belong to;
2. all events of these days are written once to a staging folder, in order;
3. the plan (staging folder and days) is logged; until then the lake is untouched;
4. the days are replaced from the staging folder, a few at a time, and each is
   logged when it is done.

A repair that was stopped goes on with the unfinished days of the logged plan when
it is called again with the same ``work_path``. No other job may write to the lake
until then. Staging folders are kept; remove them when the lake is right.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import utc_date
from listenlake.schemas import EVENT_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS
from listenlake.sources.lake import read_lake, with_partition_columns

FILE_BYTES = 256 << 20
DAY = "struct<event_year: int, event_month: int, event_day: int>"
PLAN_SCHEMA = f"plan string, planned_at timestamp, day {DAY}"
DONE_SCHEMA = f"plan string, day {DAY}"


def _stored_day() -> Column:
    return F.struct(*PARTITION_COLUMNS).alias("day")


def _event_day() -> Column:
    date = utc_date("event_ts")
    return F.struct(F.year(date).alias("event_year"), F.month(date).alias("event_month"), F.dayofmonth(date).alias("event_day")).alias("day")


def days_to_repair(lake: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Distinct ``day`` values of a lake (read from its files) whose rows or files are out of order.

    That is a day with events of another day, one such an event belongs to, one
    with an event that is stored more than once, and one in more than twice as
    many files as its size needs.
    """
    stored, own = _stored_day(), _event_day()
    moved = lake.where(~stored.eqNullSafe(own)).select(F.explode(F.array(stored, own)).alias("day"))
    repeated = (lake.groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"), F.collect_set(stored).alias("days"))
                .where("rows > 1").select(F.explode("days").alias("day")))
    files = lake.groupBy(stored, F.col("_metadata.file_path").alias("file")).agg(F.first("_metadata.file_size").alias("bytes"))
    split = files.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")).where(
        F.col("files") > 2 * F.ceil(F.col("bytes") / file_bytes))
    return moved.unionByName(repeated).unionByName(split.select("day")).distinct()


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _make_plan(spark: SparkSession, lake_path: str, work_path: str, file_bytes: int) -> None:
    """Stage the days that need repair and log them; without any, nothing is written."""
    lake = read_lake(spark, lake_path)
    # One row for each day of the calendar that needs repair, so these lists are short.
    days = days_to_repair(lake, file_bytes).collect()
    if not days:
        return
    plan = uuid.uuid4().hex
    listed = F.broadcast(spark.createDataFrame(days, f"day {DAY}"))
    rows = lake.join(listed, _stored_day().eqNullSafe(F.col("day")), "left_semi")
    kept = with_partition_columns(rows.select(*EVENT_COLUMNS).dropDuplicates(["event_id"]))
    kept.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{work_path}/staged-{plan}")
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(plan, now, row.day) for row in days], PLAN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_path}/plans")


def _replace_days(spark: SparkSession, lake_path: str, staged: DataFrame, days: list, file_bytes: int) -> None:
    """Make the lake hold the staged rows of ``days``, each in as many files as its size needs."""
    listed = F.broadcast(spark.createDataFrame([(day,) for day in days], f"day {DAY}"))
    rows = staged.join(listed, _stored_day().eqNullSafe(F.col("day")), "left_semi")
    sizes = rows.groupBy(_stored_day(), F.col("_metadata.file_path").alias("file")).agg(F.first("_metadata.file_size").alias("bytes"))
    sizes = sizes.groupBy(F.col("day").alias("sized")).agg(F.ceil(F.sum("bytes") / file_bytes).alias("files"))
    dealt = rows.select(*LAKE_COLUMNS).join(F.broadcast(sizes), _stored_day().eqNullSafe(F.col("sized")))
    (dealt.withColumn("file", F.pmod(F.xxhash64("event_id"), F.col("files"))).repartition(*PARTITION_COLUMNS, "file").select(*LAKE_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(lake_path))
    filled = {row.sized for row in sizes.select("sized").collect()}
    for day in days:
        if day not in filled:  # all its events belong to other days
            leaf = "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in zip(PARTITION_COLUMNS, day, strict=True))
            spark.createDataFrame([], LAKE_SCHEMA).select(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{lake_path.rstrip('/')}/{leaf}")


def repair_lake(spark: SparkSession, lake_path: str, work_path: str, file_bytes: int = FILE_BYTES, batch_days: int = 31) -> int:
    """Repair the lake at ``lake_path``, or finish a repair that was stopped; returns the days rewritten.

    ``work_path`` keeps the staged rows and the log; it must be shared storage
    outside the lake. No value is judged or changed: of the rows equal in
    ``event_id`` one stays, and partition values become the UTC date of
    ``event_ts``, NULL without one. A lake in order is left as it is.
    """
    work_path = work_path.rstrip("/")

    def unfinished() -> list:
        plans, done = _log(spark, f"{work_path}/plans", PLAN_SCHEMA), _log(spark, f"{work_path}/done", DONE_SCHEMA)
        newest = plans.agg(F.max(F.struct("planned_at", "plan"))["plan"].alias("newest"))
        left = plans.join(F.broadcast(newest), F.col("plan") == F.col("newest")).select("plan", "day").exceptAll(done)
        return left.orderBy("day").collect()

    rewritten, left = 0, unfinished()
    if not left:
        _make_plan(spark, lake_path, work_path, file_bytes)
        left = unfinished()
    for at in range(0, len(left), batch_days):
        batch = left[at:at + batch_days]
        staged = read_lake(spark, f"{work_path}/staged-{batch[0].plan}")
        _replace_days(spark, lake_path, staged, [row.day for row in batch], file_bytes)
        spark.createDataFrame(batch, DONE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_path}/done")
        rewritten += len(batch)
    return rewritten


# Expected-result SQL (DuckDB, over a ``user_events`` view) used by the tests.
LAKE_REPAIR_SQL = """
SELECT event_id, event_ts, event_name, ipv4, user_id, user_agent, track_id,
       CAST(year(CAST(timezone('UTC', event_ts) AS DATE)) AS INTEGER) AS event_year,
       CAST(month(CAST(timezone('UTC', event_ts) AS DATE)) AS INTEGER) AS event_month,
       CAST(day(CAST(timezone('UTC', event_ts) AS DATE)) AS INTEGER) AS event_day
FROM user_events
QUALIFY row_number() OVER (PARTITION BY event_id) = 1"""
