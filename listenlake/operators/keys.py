"""Row multiplication and gap-free ordered keys without a single-task step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.session import require_checkpoint_dir

# Copies of one row are produced in chunks of this size, one chunk per task slot,
# so a row that stands for millions of identical rows does not pin one task.
COPY_CHUNK = 4096


def expand_copies(df: DataFrame, count_col: str, index_col: str,
                  spread_by: list[str | Column], chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the repeats 0..n-1 in ``index_col``.

    Rows are first split into chunks of at most ``chunk`` repeats; the chunks are
    hash-spread over partitions by ``spread_by`` plus the chunk number, and only
    then expanded, so the output of a huge count is produced by many tasks.
    """
    n = F.col(count_col).cast("bigint")
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.floor((n - 1) / F.lit(chunk)).cast("bigint"))))
    spread = chunked.repartition(*spread_by, "_chunk")
    in_chunk = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    return (spread
            .withColumn("_within", F.explode(F.sequence(F.lit(0).cast("bigint"), in_chunk - 1)))
            .withColumn(index_col, F.col("_chunk") * chunk + F.col("_within"))
            .drop("_chunk", "_within"))


def dense_ordered_keys(df: DataFrame, order_cols: list[str], key_col: str,
                       spread_by: list[str] | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..N without gaps in ascending ``order_cols``.

    NULLs sort first and strings compare by code point. Identical rows take
    consecutive keys. Nothing passes through one task: identical rows are counted
    map-side first, the distinct rows are range-partitioned on the order, each
    range is numbered locally, and a running total of the per-range counts (one
    row per partition, a bounded table) gives each range its offset. This step
    runs eagerly: it checkpoints the ranged rows.
    """
    counted = df.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    # Range bounds come from sampling, so the ranged rows are materialised once
    # (to the shared checkpoint folder): the local numbering and the per-range
    # counts must see exactly the same ranges.
    require_checkpoint_dir(df.sparkSession)
    ranged = (counted.repartitionByRange(*ordered)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*ordered).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_upto", F.sum("_n").over(within))
    sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("_size")).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn("_first", F.col("_offset") + F.col("_upto") - F.col("_n") + 1)
    expanded = expand_copies(numbered, "_n", "_copy", spread_by or order_cols)
    return (expanded.withColumn(key_col, (F.col("_first") + F.col("_copy")).cast("bigint"))
            .drop("_n", "_part", "_upto", "_offset", "_first", "_copy"))
