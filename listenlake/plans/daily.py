"""Daily jobs: generate a day of events, transform a lake day into facts, backfills.

A day's transform sees only that lake day, exactly as a scheduled daily run
would; :func:`day_scoped_facts` computes that for many days in one pass by
pairing events within (lake day, user, track) instead of running day by day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.draws import keep_with_probability
from listenlake.functions.rules import parse_run_date
from listenlake.functions.timefuncs import date_key_of_date, date_of_parts, utc_date_key
from listenlake.operators import dimensions, facts, plays, synthetic
from listenlake.operators.facts import facts_cte
from listenlake.sources import lake as lake_io
from listenlake.sources import warehouse
from listenlake.schemas import FACT_COLUMNS, LAKE_COLUMNS

DAILY_JOBS = ("daily_run", "daily_transform")


def date_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def day_events(users: DataFrame, data_date: str | dt.date, seed: int = 0,
               fraction: float = 0.1, cap: int | None = 100) -> DataFrame:
    """Synthetic events of one day for a repeatable ``fraction`` of the listeners in ``users``.

    ``users`` is a user dimension; a listener delivered in several profiles is one. Draws are keyed by user_dim_id and the date,
    so days draw independently and a rerun gives the same rows.
    """
    day = lake_io.as_date(data_date)
    active = (synthetic.one_row_per_listener(users, "user_dim_id").where(keep_with_probability(
        fraction, seed, "active_users:" + day.isoformat(), "user_dim_id"))
        .select("user_id", "track_ids", "user_dim_id"))
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return synthetic.synthetic_clickstream(active, start, start + dt.timedelta(days=1),
                                           cap=cap, seed=seed, key="user_dim_id")


def generate_day(spark: SparkSession, database: str, lake_path: str, data_date: str | dt.date,
                 seed: int = 0, fraction: float = 0.1, cap: int | None = 100,
                 replace: bool = False) -> DataFrame:
    """Draw the day's active users from dim_users and land their synthetic events.

    Appends to the lake by default; ``replace`` rewrites the day instead, so a
    rerun with the same seed leaves the lake unchanged. Returns the generated
    rows with their partition values.
    """
    day = lake_io.as_date(data_date)
    events = day_events(spark.table(f"{database}.dim_users"), day, seed, fraction, cap)
    if replace:
        lake_io.replace_day(events, lake_path, day)
    else:
        lake_io.append_events(events, lake_path)
    return lake_io.with_partition_columns(events)


@dataclass
class TransformResult:
    """Fact rows a transform produced and what it wrote."""
    rows: DataFrame
    report: warehouse.FactWriteReport


def transform_day(spark: SparkSession, database: str, lake: DataFrame,
                  data_date: str | dt.date) -> TransformResult:
    """Turn one lake day into facts and replace that day's fact partition.

    Only that day's rows are paired. Rows whose date key is NULL or another day
    are returned and counted but not written. A day without lake rows raises
    before anything is written. Rerunning gives the same table.
    """
    day = lake_io.as_date(data_date)
    events = lake_io.scan_day(lake, day)
    rows = facts.fact_trackplays(events, spark.table(f"{database}.dim_users"),
                                 spark.table(f"{database}.dim_tracks"))
    report = warehouse.replace_fact_day(spark, rows, f"{database}.fct_trackplays", date_key(day))
    return TransformResult(report.rows, report)


def daily_run(spark: SparkSession, database: str, lake_path: str, data_date: str | dt.date,
              seed: int = 0, replace: bool = False) -> TransformResult:
    """Generate the day into the lake, then transform that same day."""
    generate_day(spark, database, lake_path, data_date, seed=seed, replace=replace)
    return transform_day(spark, database, lake_io.read_lake(spark, lake_path), data_date)


def with_lake_date(events: DataFrame) -> DataFrame:
    return events.withColumn("lake_date",
                             date_of_parts("event_year", "event_month", "event_day"))


def day_scoped_plays(events: DataFrame) -> DataFrame:
    """Plays per lake day, each day paired on its own rows (``lake_date`` first)."""
    scoped = with_lake_date(events).where(F.col("lake_date").isNotNull())
    return plays.play_durations(scoped, scope=["lake_date"])


def facts_from_day_plays(day_plays: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    keyed = facts.lookup_track_keys(
        facts.lookup_user_keys(
            day_plays.select("lake_date", "user_id", "track_id", "play_duration_ms",
                             utc_date_key("play_start_ts").alias("play_start_date_dim_id")),
            users), tracks)
    return keyed.select("lake_date", *FACT_COLUMNS)


def day_scoped_facts(events: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Fact rows per lake day as each day's own transform returns them.

    Input: lake rows with partition values. Output: ``lake_date`` plus the fact
    columns; events are paired within their lake day only.
    """
    return facts_from_day_plays(day_scoped_plays(events), users, tracks)


def valid_requested_days(run_dates: DataFrame) -> DataFrame:
    """Distinct valid yyyy-MM-dd dates requested for daily_run or daily_transform."""
    return (run_dates.where(F.col("job").isin(*DAILY_JOBS))
            .select(parse_run_date(F.col("data_date")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())


@dataclass
class BackfillReport:
    """Outcome of a backfill: days done now, days skipped and bad requests."""
    transformed: list[dt.date] = field(default_factory=list)
    already_done: list[dt.date] = field(default_factory=list)
    without_lake_rows: list[dt.date] = field(default_factory=list)
    invalid_requests: DataFrame | None = None


def backfill(spark: SparkSession, database: str, lake: DataFrame, run_dates: DataFrame,
             progress_path: str, batch_days: int = 7) -> BackfillReport:
    """Re-transform every valid requested day; resumable through a progress log.

    Days are processed in batches of ``batch_days``; each batch pairs its days
    in one pass (each day on its own rows), replaces those days' fact partitions
    and then appends the days to the progress log at ``progress_path``. After a
    stop, a rerun skips logged days. Days without lake rows are skipped and
    reported; malformed or missing dates are reported with their run_id.
    """
    report = BackfillReport()
    report.invalid_requests = (run_dates.where(F.col("job").isin(*DAILY_JOBS))
                               .where(parse_run_date(F.col("data_date")).isNull())
                               .select("run_id", "job", "data_date"))
    # The requested days and the lake's day list are control data: one row per day.
    requested = sorted(r["day"] for r in valid_requested_days(run_dates).collect())
    present = {r["lake_date"] for r in with_lake_date(lake).select("lake_date")
               .where(F.col("lake_date").isin(requested) if requested else F.lit(False))
               .distinct().collect()}
    try:
        done = {r["day"] for r in spark.read.parquet(progress_path).collect()}
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        done = set()
    todo = []
    for day in requested:
        if day not in present:
            report.without_lake_rows.append(day)
        elif day in done:
            report.already_done.append(day)
        else:
            todo.append(day)
    for i in range(0, len(todo), batch_days):
        batch = todo[i:i + batch_days]
        transform_days(spark, database, lake, batch)
        spark.createDataFrame([(d,) for d in batch], "day date").write.mode("append").parquet(
            progress_path)
        report.transformed.extend(batch)
    return report


def transform_days(spark: SparkSession, database: str, lake: DataFrame,
                   days: list[dt.date]) -> warehouse.FactWriteReport:
    """Daily transform of several lake days in one pass; replaces each day's partition.

    Each day is paired on its own rows, as its own daily run would; a day whose
    transform yields no rows for itself ends with an empty partition.
    """
    table = f"{database}.fct_trackplays"
    rows = with_lake_date(lake).where(F.col("lake_date").isin(days)).select(*LAKE_COLUMNS)
    day_facts = day_scoped_facts(rows, spark.table(f"{database}.dim_users"),
                                 spark.table(f"{database}.dim_tracks"))
    own_day = day_facts.where(
        F.col("play_start_date_dim_id") == date_key_of_date(F.col("lake_date")))
    written = warehouse.write_fact_days(spark, own_day.select(*FACT_COLUMNS), table)
    for day in days:
        if date_key(day) not in written.date_keys:
            warehouse.clear_fact_day(spark, table, date_key(day))
    return written


def full_rebuild(spark: SparkSession, database: str, lake: DataFrame) -> warehouse.FactWriteReport:
    """Rebuild the whole fact table from the entire lake in one pass."""
    rows = facts.fact_trackplays(lake.select(*LAKE_COLUMNS),
                                 spark.table(f"{database}.dim_users"),
                                 spark.table(f"{database}.dim_tracks"))
    return warehouse.replace_all_facts(spark, rows, f"{database}.fct_trackplays")


def lake_fact_reconcile(lake: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per lake day: stored rows, paired plays, fact rows produced and written, left out."""
    dated = with_lake_date(lake).where(F.col("lake_date").isNotNull())
    lake_rows = dated.groupBy("lake_date").agg(F.count(F.lit(1)).alias("lake_rows"))
    paired = day_scoped_plays(dated.select(*LAKE_COLUMNS))
    day_plays = paired.groupBy("lake_date").agg(F.count(F.lit(1)).alias("plays"))
    day_facts = (facts_from_day_plays(paired, users, tracks)
                 .groupBy("lake_date")
                 .agg(F.count(F.lit(1)).alias("fact_rows"),
                      F.count_if(F.col("play_start_date_dim_id")
                                 == date_key_of_date(F.col("lake_date"))).alias("written_rows")))
    out = (lake_rows.join(day_plays, "lake_date", "left").join(day_facts, "lake_date", "left")
           .fillna(0, ["plays", "fact_rows", "written_rows"]))
    return out.select("lake_date", "lake_rows", "plays", "fact_rows", "written_rows",
                      (F.col("fact_rows") - F.col("written_rows")).alias("left_out"))


def lake_day_fingerprints(lake: DataFrame) -> DataFrame:
    """Per lake day: row count and an order-free hash sum of its rows."""
    dated = with_lake_date(lake).where(F.col("lake_date").isNotNull())
    return dated.groupBy("lake_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.xxhash64(*LAKE_COLUMNS) % F.lit(1 << 40)).alias("row_hash"))


def record_build(spark: SparkSession, lake: DataFrame, days: list[dt.date], log_path: str) -> None:
    """Append the current fingerprints of ``days`` to the build log at ``log_path``."""
    if not days:
        return
    fp = lake_day_fingerprints(with_lake_date(lake).where(F.col("lake_date").isin(days))
                               .select(*LAKE_COLUMNS))
    fp.withColumn("built_at", F.current_timestamp()).write.mode("append").parquet(log_path)


def changed_days(spark: SparkSession, lake: DataFrame, log_path: str) -> DataFrame:
    """Lake days whose rows differ from the latest recorded build (or were never built)."""
    current = lake_day_fingerprints(lake)
    log = spark.read.parquet(log_path)
    latest = (log.groupBy("lake_date").agg(F.max_by(F.struct("row_count", "row_hash"), "built_at")
                                           .alias("_b"))
              .select("lake_date", F.col("_b.row_count").alias("built_rows"),
                      F.col("_b.row_hash").alias("built_hash")))
    joined = current.join(latest, "lake_date", "left")
    return (joined.where(F.col("built_rows").isNull() | (F.col("built_rows") != F.col("row_count"))
                         | (F.col("built_hash") != F.col("row_hash")))
            .select("lake_date", F.coalesce("built_rows", F.lit(0).cast("bigint")).alias("built_rows"),
                    F.col("row_count").alias("lake_rows")))


def reprocess_late_days(spark: SparkSession, database: str, lake: DataFrame,
                        log_path: str) -> DataFrame:
    """Re-transform only lake days that changed since their facts were built.

    Returns one row per re-transformed day: rows at the last build, rows now,
    and fact rows written for the day.
    """
    changed = changed_days(spark, lake, log_path)
    # One row per changed day: control data that decides which partitions to redo.
    found = changed.collect()
    days = sorted(r["lake_date"] for r in found)
    written = transform_days(spark, database, lake, days) if days else None
    per_day = ({} if written is None else
               {r[0]: r[1] for r in written.rows.groupBy("play_start_date_dim_id").count().collect()
                if r[0] is not None})
    record_build(spark, lake, days, log_path)
    out = [(r["lake_date"], r["built_rows"], r["lake_rows"], per_day.get(date_key(r["lake_date"]), 0))
           for r in found]
    return spark.createDataFrame(
        out, "lake_date date, built_rows bigint, lake_rows bigint, written_rows bigint")


def seed_month(spark: SparkSession, raw_tracks: DataFrame, database: str, location: str | None,
               lake_path: str, users: int = 10_000, first_day: dt.date = dt.date(2024, 3, 1),
               last_day: dt.date = dt.date(2024, 3, 31), seed: int = 0,
               pool_fraction: float = 0.0005, cap: int | None = 100) -> None:
    """Seed an empty warehouse for load tests: invented users, then daily events.

    dim_tracks comes from the catalogue, dim_users from synthetic profiles with
    the catalogue's track pool; then each day from ``first_day`` to
    ``last_day`` is generated and appended as its own daily run would, one
    bounded job per day.
    """
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    warehouse.create_warehouse(spark, database, location)
    warehouse.overwrite_dimension(spark, dimensions.track_dimension(raw_tracks),
                                  f"{database}.dim_tracks")
    pool = dimensions.track_pool(spark.table(f"{database}.dim_tracks"), pool_fraction, seed)
    profiles = synthetic.synthetic_profiles(spark, users, seed)
    warehouse.overwrite_dimension(spark, dimensions.user_dimension(profiles, pool),
                                  f"{database}.dim_users")
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    for day in days:
        generate_day(spark, database, lake_path, day, seed=seed, cap=cap)


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
_LAKE_DAYS = """
lake_days AS (
    SELECT make_date(event_year, event_month, event_day) AS lake_date, *
    FROM user_events
    WHERE event_year IS NOT NULL AND event_month IS NOT NULL AND event_day IS NOT NULL
)"""

DAILY_TRANSFORM_SQL = facts_cte(
    "(SELECT * FROM user_events WHERE event_year = 2024 AND event_month = 3 AND event_day = 15)"
) + "\nSELECT * FROM facts"

FACT_FULL_REBUILD_SQL = facts_cte() + "\nSELECT * FROM facts WHERE play_start_date_dim_id IS NOT NULL"

_DAY_FACTS = facts_cte("lake_days", "lake_date").replace("WITH ", "WITH " + _LAKE_DAYS + ",", 1)

LAKE_FACT_RECONCILE_SQL = _DAY_FACTS + """,
stored AS (SELECT lake_date, count(*) AS lake_rows FROM lake_days GROUP BY ALL),
paired AS (SELECT lake_date, count(*) AS plays FROM plays GROUP BY ALL),
produced AS (
    SELECT lake_date, count(*) AS fact_rows,
           count(*) FILTER (WHERE play_start_date_dim_id
                            = CAST(strftime(lake_date, '%Y%m%d') AS INTEGER)) AS written_rows
    FROM facts GROUP BY ALL
)
SELECT s.lake_date, s.lake_rows, coalesce(p.plays, 0) AS plays,
       coalesce(f.fact_rows, 0) AS fact_rows, coalesce(f.written_rows, 0) AS written_rows,
       coalesce(f.fact_rows, 0) - coalesce(f.written_rows, 0) AS left_out
FROM stored s LEFT JOIN paired p USING (lake_date) LEFT JOIN produced f USING (lake_date)"""

DAILY_BACKFILL_SQL = _DAY_FACTS + """,
requested AS (
    SELECT DISTINCT CAST(try_strptime(data_date, '%Y-%m-%d') AS DATE) AS d FROM run_dates
    WHERE job IN ('daily_run', 'daily_transform')
      AND regexp_full_match(data_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT user_dim_id, track_dim_id, play_duration_ms, play_start_date_dim_id FROM facts
WHERE lake_date IN (SELECT d FROM requested)
  AND play_start_date_dim_id = CAST(strftime(lake_date, '%Y%m%d') AS INTEGER)"""
