"""Weekly charts of the most-played tracks, each place set beside the track's earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import utc_date
from listenlake.operators.plays import MARKED_EVENTS_CTE


def weekly_chart(plays: DataFrame, catalogue: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most-played catalogue tracks of every UTC week, which starts on Monday.

    ``plays`` are timed plays; those without a start or of tracks outside
    ``catalogue`` are left out. Tracks are ranked by plays, then by listeners, then
    by id, so no two share a rank. A track listed more than once is named by its
    lowest ``row_index``. ``previous_rank`` is NULL unless the track was on the chart
    seven days before; ``peak_rank`` and ``weeks_on_chart`` cover all charts so far.

    Plays are summed by listener before they are summed by track, so a track that
    everybody plays is spread over many tasks, and each task keeps only its own
    ``size`` best tracks of a week for the ranking.
    """
    names = catalogue.groupBy("track_id").agg(F.min_by("track_name", "row_index").alias("track_name"))
    week = F.trunc(utc_date("play_start_ts"), "week").alias("week_start")
    by_listener = (plays.where(F.col("play_start_ts").isNotNull()).select(week, "track_id", "user_id")
                   .groupBy("week_start", "track_id", "user_id").agg(F.count(F.lit(1)).alias("plays")))
    totals = by_listener.groupBy("week_start", "track_id").agg(
        F.sum("plays").alias("play_count"), F.count("user_id").alias("listeners"))
    best = Window.partitionBy("week_start").orderBy(F.desc("play_count"), F.desc("listeners"), "track_id")
    chart = totals.join(names, "track_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    weeks = Window.partitionBy("track_id").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "track_id", "track_name", "play_count", "listeners",
        F.when(week_before, F.lag("rank").over(weeks)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"), F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"))


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
WEEKLY_CHART_SQL = f"""WITH {MARKED_EVENTS_CTE}, totals AS (
    SELECT CAST(date_trunc('week', CAST(timezone('UTC', play_start_ts) AS DATE)) AS DATE) AS week_start, track_id,
           count(*) AS play_count, count(DISTINCT user_id) AS listeners
    FROM plays WHERE play_start_ts IS NOT NULL AND track_id IN (SELECT track_id FROM raw_tracks)
    GROUP BY ALL
), chart AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, listeners DESC, track_id) AS INTEGER) AS rank
    FROM totals QUALIFY rank <= 100
)
SELECT c.week_start, c.rank, c.track_id,
       (SELECT arg_min_null(t.track_name, t.row_index) FROM raw_tracks t WHERE t.track_id = c.track_id) AS track_name,
       c.play_count, c.listeners,
       (SELECT max(b.rank) FROM chart b WHERE b.track_id = c.track_id AND b.week_start = c.week_start - 7) AS previous_rank,
       (SELECT min(b.rank) FROM chart b WHERE b.track_id = c.track_id AND b.week_start <= c.week_start) AS peak_rank,
       (SELECT count(*) FROM chart b WHERE b.track_id = c.track_id AND b.week_start <= c.week_start) AS weeks_on_chart
FROM chart c"""
