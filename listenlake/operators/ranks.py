"""Ranks within groups of any size, without one task for a large group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.session import require_checkpoint_dir


def rank_in_groups(rows: DataFrame, group: list[str], value: str, rank: str) -> DataFrame:
    """Add ``rank``: 1 plus the rows of the same group with a higher ``value``, so equal values share a rank.

    Rows are sorted over all tasks by group and value, so a large group lies in
    several neighbouring ranges and equal values in one. Each range is ranked by
    itself; only the group that a range begins with may have rows in earlier
    ranges, so one offset for each range puts that right. NULL values come last.
    Writes the sorted rows to the checkpoint folder, as both steps must see the same ranges.
    """
    require_checkpoint_dir(rows.sparkSession)
    order = F.col(value).desc_nulls_last()
    ranged = (rows.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()).checkpoint())
    sizes = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.sum("_rows").over(before)).where("_before is not null").select(
        *[F.col(name).alias(f"_{name}") for name in group], F.col("_range").alias("_at"), "_before")
    same = F.col("_range") == F.col("_at")
    for name in group:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    within = F.rank().over(Window.partitionBy("_range", *group).orderBy(order))
    # Ranges are contiguous, so there is at most one offset for each.
    return (ranged.withColumn("_within", within).join(F.broadcast(offsets), same, "left")
            .select(*rows.columns, (F.col("_within") + F.coalesce("_before", F.lit(0))).alias(rank)))
