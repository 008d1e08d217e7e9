"""Plays of one listener that run at the same time.

Start and end times are sorted within buckets of time, and a small table with one
row for each listener and bucket carries over what is still running. So a long play
counts wherever it runs, and a busy listener is spread over their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.timefuncs import floor_millis
from listenlake.operators.plays import MARKED_EVENTS_CTE

DAY_MS = 86_400_000


def running_counts(spans: DataFrame, key: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """How many ``spans`` of a key run from each moment at which that may change: ``key``, ``at``, ``until``, ``running``.

    ``spans`` has whole numbers ``start`` and ``stop``; the end itself is outside.
    """
    changes = spans.select(key, F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more")),
                                                 F.struct(F.col("stop").alias("at"), F.lit(-1).alias("more")))))
    changes = changes.groupBy(key, "at").agg(F.sum("more").alias("more")).withColumn("_bucket", F.floor(F.col("at") / bucket_ms))
    buckets = Window.partitionBy(key).orderBy("_bucket")
    carried = changes.groupBy(key, "_bucket").agg(F.sum("more").alias("_sum"), F.min("at").alias("_first")).select(
        key, "_bucket", F.coalesce(F.sum("_sum").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_open"),
        F.lead("_first").over(buckets).alias("_next"))
    within = Window.partitionBy(key, "_bucket").orderBy("at")
    return (changes.withColumn("_sum", F.sum("more").over(within)).withColumn("_until", F.lead("at").over(within))
            .join(carried, [key, "_bucket"]).select(key, "at", F.coalesce("_until", "_next").alias("until"), (F.col("_sum") + F.col("_open")).alias("running")))


def with_overlap(spans: DataFrame, key: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """``spans`` with ``overlaps``: whether another span of the same key runs at some moment of it."""
    placed = spans.withColumn("_bucket", F.floor(F.col("start") / bucket_ms))
    buckets = Window.partitionBy(key).orderBy("_bucket")
    carried = placed.groupBy(key, "_bucket").agg(F.max("stop").alias("_stop"), F.min("start").alias("_start")).select(
        key, "_bucket", F.max("_stop").over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"), F.lead("_start").over(buckets).alias("_after"))
    within = Window.partitionBy(key, "_bucket").orderBy("start", "stop")
    own_before = F.max("stop").over(within.rowsBetween(Window.unboundedPreceding, -1))
    joined = (placed.withColumn("_own_before", own_before).withColumn("_own_after", F.lead("start").over(within)).join(carried, [key, "_bucket"]))
    overlaps = (F.greatest("_own_before", "_before") > F.col("start")) | (F.least("_own_after", "_after") < F.col("stop"))
    return joined.select(*spans.columns, F.coalesce(overlaps, F.lit(False)).alias("overlaps"))


def shared_accounts(plays: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Listeners with several plays at once: how many plays, how many at most and when, and for how long.

    Plays without a listener, a start or a length above 0 are left out. ``shared_ms``
    counts each moment once. Plays that only touch do not overlap.
    """
    start = floor_millis(F.col("play_start_ts"))
    spans = plays.where(F.col("user_id").isNotNull() & F.col("play_start_ts").isNotNull() & (F.col("play_duration_ms") > 0)).select(
        "user_id", start.alias("start"), (start + F.col("play_duration_ms")).alias("stop"))
    counts = with_overlap(spans, "user_id", bucket_ms).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("overlaps").alias("overlapping_plays"))
    busy = running_counts(spans, "user_id", bucket_ms).where("running >= 2").groupBy("user_id").agg(
        F.sum(F.col("until") - F.col("at")).alias("shared_ms"), F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("peak"))
    return counts.join(busy, "user_id").select(
        "user_id", "plays", "overlapping_plays", (-F.col("peak.less")).alias("max_at_once"), F.timestamp_millis("peak.at").alias("peak_ts"), "shared_ms")


# Expected-result SQL (DuckDB, over a ``user_events`` view) used by the tests.
SHARED_ACCOUNTS_SQL = f"""WITH {MARKED_EVENTS_CTE}, spans AS (
    SELECT row_number() OVER () AS n, user_id, epoch_us(play_start_ts) // 1000 AS s, epoch_us(play_start_ts) // 1000 + play_duration_ms AS e
    FROM plays WHERE user_id IS NOT NULL AND play_start_ts IS NOT NULL AND play_duration_ms > 0
), moments AS (
    SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS until
    FROM (SELECT user_id, s AS t FROM spans UNION SELECT user_id, e FROM spans)
), running AS (
    SELECT m.user_id, t, until, count(*) AS n FROM moments m JOIN spans p ON p.user_id = m.user_id AND s <= t AND t < e
    GROUP BY ALL HAVING count(*) >= 2
), counts AS (
    SELECT user_id, count(*) AS plays, count(*) FILTER (EXISTS (
        SELECT 1 FROM spans o WHERE o.user_id = p.user_id AND o.n <> p.n AND o.s < p.e AND p.s < o.e)) AS overlapping_plays
    FROM spans p GROUP BY user_id
)
SELECT user_id, any_value(plays), any_value(overlapping_plays), max(n) AS max_at_once,
       timezone('UTC', make_timestamp(arg_max(t, (n, -t)) * 1000)) AS peak_ts, CAST(sum(until - t) AS BIGINT) AS shared_ms
FROM running JOIN counts USING (user_id) GROUP BY user_id"""
