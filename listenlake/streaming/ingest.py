"""Streaming landing of events into the lake, with and without validation.

The event source is a landing folder of parquet files read with the declared
schema. Progress lives in a checkpoint folder, so a stopped query resumes where
it left off:

* plain ingest uses the parquet file sink, whose commit log makes every
  micro-batch land exactly once;
* validated ingest writes two outputs per micro-batch from ``foreachBatch``;
  each write replaces only the partitions tagged with that batch's id, so a
  micro-batch replayed after a crash overwrites its own earlier attempt instead
  of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.quality import validate_events
from listenlake.schemas import (EVENT_COLUMNS, EVENT_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA,
                                PARTITION_COLUMNS)
from listenlake.sources.lake import with_partition_columns

BATCH_COLUMN = "batch_id"


def event_stream(spark: SparkSession, landing: str, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming events from parquet files in ``landing`` (optionally name-filtered)."""
    reader = spark.readStream.schema(LAKE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_to_lake(stream: DataFrame, lake_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Land every event in the lake, partitioned by the UTC date of its time.

    Late rows are written like any other; nothing is dropped for lateness.
    """
    writer = (with_partition_columns(stream).writeStream.format("parquet")
              .partitionBy(*PARTITION_COLUMNS)
              .option("path", lake_path).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def write_batch_partitions(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    """Write ``df`` under ``path`` replacing only this batch's partitions (idempotent)."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, BATCH_COLUMN).parquet(path))


def validated_ingest(stream: DataFrame, lake_path: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Valid events to the lake, rejected ones with ``reject_reason`` to quarantine."""

    def land(batch: DataFrame, batch_id: int) -> None:
        judged = validate_events(batch).persist()
        try:
            valid = with_partition_columns(judged.where(F.col("reject_reason").isNull())
                                           .select(*EVENT_COLUMNS))
            write_batch_partitions(valid, lake_path, batch_id, PARTITION_COLUMNS)
            write_batch_partitions(judged.where(F.col("reject_reason").isNotNull()),
                                   quarantine_path, batch_id, [])
        finally:
            judged.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_validated(spark: SparkSession, lake_path: str, quarantine_path: str) -> DataFrame:
    """Lake rows (reason NULL) and quarantined rows, with the seven event columns."""
    lake_schema = T.StructType(LAKE_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    quarantine_schema = T.StructType(EVENT_SCHEMA.fields + [
        T.StructField("reject_reason", T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())])
    valid = (spark.read.schema(lake_schema).parquet(lake_path)
             .select(*EVENT_COLUMNS, F.lit(None).cast("string").alias("reject_reason")))
    rejected = spark.read.schema(quarantine_schema).parquet(quarantine_path).select(
        *EVENT_COLUMNS, "reject_reason")
    return valid.unionByName(rejected)


def read_stream_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """A lake written by the streaming jobs, as its ten lake columns."""
    return spark.read.parquet(lake_path).select(*LAKE_COLUMNS)
