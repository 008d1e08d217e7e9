"""Tables stored as folders, and values at the edge of a rule."""

from pyspark.sql import functions as F

from datadir import data_root
from listenlake.functions.rules import USER_ID_PATTERN
from listenlake.functions.timefuncs import utc_date_key
from listenlake.streaming import jobs as stream_jobs


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    events = spark.read.parquet(f"{data_root()}/sf0.001/user_events.parquet")
    events.repartition(3).write.parquet(f"{scratch}/user_events.parquet")
    assert stream_jobs.stream_lake_ingest(spark, scratch).count() == events.count() > 0


def test_an_id_with_a_newline_is_rejected(spark):
    row = spark.sql("SELECT repeat('a', 22) AS good, concat(repeat('a', 22), '\n') AS bad").select(
        F.col("good").rlike(USER_ID_PATTERN), F.col("bad").rlike(USER_ID_PATTERN)).first()
    assert tuple(row) == (True, False)


def test_last_microseconds_belong_to_their_day(spark):
    row = spark.sql("SELECT timestamp'2400-12-31 23:59:59.999999' AS late, timestamp'1969-12-31 23:59:59.999999' AS early")
    assert tuple(row.select(utc_date_key("late"), utc_date_key("early")).first()) == (24001231, 19691231)
