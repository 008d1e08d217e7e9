"""The warehouse: three dimension tables and a date-partitioned play fact table.

Tables are catalog tables ``USING parquet`` in one database. Dimensions are
replaced whole; the fact table is replaced one day partition at a time, so a
rerun of a day never doubles it and other days stay as they are.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlake.schemas import FACT_COLUMNS, WAREHOUSE_TABLES
from listenlake.session import require_checkpoint_dir

FACT_TABLE = "fct_trackplays"
DATE_KEY = "play_start_date_dim_id"


def create_warehouse(spark: SparkSession, database: str = "dwh", location: str | None = None,
                     reset: bool = False) -> None:
    """Create the database and its four tables if missing; drop them first only on ``reset``."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    for table, (ddl, partition) in WAREHOUSE_TABLES.items():
        part = f" PARTITIONED BY ({partition})" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({ddl}) USING parquet{part}")


def table_sizes(spark: SparkSession, database: str = "dwh") -> dict[str, int]:
    """Rows of each of the four tables."""
    return {table: spark.table(f"{database}.{table}").count() for table in WAREHOUSE_TABLES}


def describe_warehouse(spark: SparkSession, database: str = "dwh") -> DataFrame:
    """One row per column of the four tables as the catalog reports them."""
    rows = []
    for table in WAREHOUSE_TABLES:
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, pos, col.name, col.dataType, bool(col.isPartition)))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("is_partition", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def typed_for(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """``df`` with the table's columns, matched by name and cast to the table's types."""
    target = spark.table(table).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: input lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def overwrite_dimension(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace all rows of a dimension table, matching columns by name with casts.

    The cast rows are checkpointed first (to the session's shared checkpoint
    folder), so a value that does not fit its column fails the job before the
    old contents are touched.
    """
    require_checkpoint_dir(spark)
    typed = typed_for(spark, df, table).checkpoint(eager=True)
    typed.write.insertInto(table, overwrite=True)


@contextlib.contextmanager
def partition_overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass
class FactWriteReport:
    """What a fact write did: rows written and rows left out, by reason.

    ``rows`` is the materialised input (all rows, written or not).
    """
    written_rows: int
    null_date_key_rows: int
    other_date_key_rows: int = 0
    rows: DataFrame | None = None
    date_keys: tuple[int, ...] = ()


def _dealt_by_day(facts: DataFrame) -> DataFrame:
    """The dated rows, each day in as few tasks as its size needs, so that files follow size and not tasks x days."""
    return facts.where(F.col(DATE_KEY).isNotNull()).hint("rebalance", DATE_KEY)


def write_fact_days(spark: SparkSession, facts: DataFrame, table: str) -> FactWriteReport:
    """Replace, for each date key present in ``facts``, that partition with its rows.

    Partitions of other keys stay unchanged; rows without a date key are not
    written and only counted. The input is checkpointed once so counting and
    writing read the same materialised rows.
    """
    require_checkpoint_dir(spark)
    typed = typed_for(spark, facts.select(*FACT_COLUMNS), table).checkpoint(eager=True)
    # One row per date key (bounded by the days written): counts and the key list.
    per_key = {r[0]: r[1] for r in typed.groupBy(DATE_KEY).count().collect()}
    nulls = per_key.pop(None, 0)
    with partition_overwrite_mode(spark, "dynamic"):
        _dealt_by_day(typed).write.insertInto(table, overwrite=True)
    return FactWriteReport(sum(per_key.values()), nulls, 0, typed, tuple(sorted(per_key)))


def clear_fact_day(spark: SparkSession, table: str, date_key: int) -> None:
    """Empty one date partition of the fact table (static partition overwrite)."""
    cols = ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in (
        ("user_dim_id", "BIGINT"), ("track_dim_id", "BIGINT"), ("play_duration_ms", "BIGINT")))
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({DATE_KEY} = {int(date_key)}) "
              f"SELECT {cols} WHERE false")


def replace_fact_day(spark: SparkSession, facts: DataFrame, table: str,
                     date_key: int) -> FactWriteReport:
    """Make partition ``date_key`` hold exactly the input rows with that key.

    Rows with a NULL or another key are counted, not written. An input without
    rows for the day clears the partition.
    """
    require_checkpoint_dir(spark)
    typed = typed_for(spark, facts.select(*FACT_COLUMNS), table).checkpoint(eager=True)
    key = F.col(DATE_KEY)
    counts = typed.agg(F.count_if(key == date_key).alias("day"),
                       F.count_if(key.isNull()).alias("nulls"),
                       F.count_if(key != date_key).alias("other")).first()
    view = f"_listenlake_day_{abs(hash((table, date_key, id(typed))))}"
    typed.where(key == date_key).drop(DATE_KEY).createOrReplaceTempView(view)
    try:
        cols = ", ".join(c for c in FACT_COLUMNS if c != DATE_KEY)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({DATE_KEY} = {int(date_key)}) "
                  f"SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return FactWriteReport(int(counts["day"]), int(counts["nulls"]), int(counts["other"]), typed)


def replace_all_facts(spark: SparkSession, facts: DataFrame, table: str) -> FactWriteReport:
    """Replace the whole fact table with the dated input rows; emptied days disappear."""
    require_checkpoint_dir(spark)
    typed = typed_for(spark, facts.select(*FACT_COLUMNS), table).checkpoint(eager=True)
    counts = typed.agg(F.count_if(F.col(DATE_KEY).isNull()).alias("nulls"),
                       F.count_if(F.col(DATE_KEY).isNotNull()).alias("dated")).first()
    with partition_overwrite_mode(spark, "static"):
        _dealt_by_day(typed).write.insertInto(table, overwrite=True)
    return FactWriteReport(int(counts["dated"]), int(counts["nulls"]), 0, typed)


# Expected-result SQL (DuckDB): the columns a freshly created warehouse reports.
WAREHOUSE_COLUMNS_SQL = """
SELECT * FROM (VALUES
    ('dim_tracks', 1, 'track_dim_id', 'bigint', false),
    ('dim_tracks', 2, 'track_id', 'string', false),
    ('dim_tracks', 3, 'track_name', 'string', false),
    ('dim_tracks', 4, 'artists', 'array<string>', false),
    ('dim_tracks', 5, 'album_name', 'string', false),
    ('dim_tracks', 6, 'track_genre', 'string', false),
    ('dim_tracks', 7, 'duration_ms', 'int', false),
    ('dim_users', 1, 'user_dim_id', 'bigint', false),
    ('dim_users', 2, 'user_id', 'string', false),
    ('dim_users', 3, 'username', 'string', false),
    ('dim_users', 4, 'name', 'string', false),
    ('dim_users', 5, 'sex', 'string', false),
    ('dim_users', 6, 'address', 'string', false),
    ('dim_users', 7, 'email', 'string', false),
    ('dim_users', 8, 'birth_date', 'date', false),
    ('dim_users', 9, 'track_ids', 'array<string>', false),
    ('dim_dates', 1, 'date_dim_id', 'int', false),
    ('dim_dates', 2, 'full_date', 'date', false),
    ('dim_dates', 3, 'year', 'smallint', false),
    ('dim_dates', 4, 'month', 'tinyint', false),
    ('dim_dates', 5, 'day', 'tinyint', false),
    ('dim_dates', 6, 'week_of_year', 'tinyint', false),
    ('dim_dates', 7, 'day_of_week', 'tinyint', false),
    ('fct_trackplays', 1, 'user_dim_id', 'bigint', false),
    ('fct_trackplays', 2, 'track_dim_id', 'bigint', false),
    ('fct_trackplays', 3, 'play_duration_ms', 'bigint', false),
    ('fct_trackplays', 4, 'play_start_date_dim_id', 'int', true)
) AS t(table_name, position, column_name, data_type, is_partition)"""
