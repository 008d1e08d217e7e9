"""Mix sources to target shares by taking documents in a random but repeatable order."""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.session import require_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Each source's documents are sorted in 2 ** RANGE_BITS ranges of their random keys.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total of ``source_size`` among sources by weight, at most ``max_epochs`` times a source's size.

    ``sizes`` has one row a source. Weights repeat over the sources in code-point
    order, NULL last. What a source cannot take goes to the others by weight
    until none is above its limit. That end state is found at once: in ascending
    order of limit over weight, a source is full exactly if its share of what the
    sources before it leave is at least its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = (sizes.withColumn("_weight", weight)
               .withColumn("_limit", F.col("source_size") * max_epochs))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    level = left / F.sum("_weight").over(onwards)
    marked = limited.withColumn("_level", level).withColumn(
        "_full", F.col("_level") * F.col("_weight") >= F.col("_limit"))
    water = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    return marked.select("source", "source_size", F.when(
        F.col("_full"), F.col("_limit").cast("double")).otherwise(F.col("_weight") * water).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 17) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``size`` (words of the text; NULL and empty texts have none), ``source``,
    ``source_size``, ``target`` and ``taken``. A source gives whole passes over
    its documents as long as its target lasts, and the rest in the order of a
    hash of ``doc_id`` and ``seed``; the document at the cut gives only the words
    still needed. Reruns agree. Runs one job eagerly, to keep the word counts.
    """
    require_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64("doc_id", F.lit(seed))
    counted = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        key.alias("_key"), F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("_range")).checkpoint()
    ranges = counted.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .select(F.col("source").alias("_source"), F.col("_range").alias("_r"), "_offset", "source_size", "target"))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (counted.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r"))))
    budget = F.floor("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    still = budget - passes * F.col("source_size") - F.col("_offset") - F.col("_before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), still))
    return placed.select("doc_id", "size", "source", "source_size", "target", taken.cast("bigint").alias("taken"))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: ``docs`` repeated as often as ``mix`` takes them, with the same columns.

    Both need a ``doc_id`` that names one document. The last pass over the
    document at a source's cut holds only the words still needed, and its
    ``n_chars`` follows; documents of which nothing is taken are left out, and so
    are texts without words.
    """
    # The mix may have any of the documents' column names, so its own get others.
    copies = mix.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.explode(F.expr("sequence(0, taken - 1, size)")).alias("_from"), F.col("taken").alias("_taken"),
        F.col("size").alias("_size"))
    chosen = copies.select("_id", F.least("_size", F.col("_taken") - F.col("_from")).alias("_words"), "_size")
    text = F.when(F.col("_words") < F.col("_size"), first_words(F.col("text"), F.col("_words"))).otherwise(F.col("text"))
    cut = docs.join(chosen, F.col("doc_id") == F.col("_id")).withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return cut.select(*docs.columns)


def first_words(text: Column, n_words: Column) -> Column:
    """``text`` up to the end of its word number ``n_words``."""
    word = re.compile(WORD)

    def cut(own: str, count: int) -> str:
        last = next(islice(word.finditer(own), count - 1, None), None) if count > 0 else None
        return own[:last.end()] if last else ""

    @F.pandas_udf("string")
    def first(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([cut(own or "", int(count)) for own, count in zip(texts, counts, strict=True)])

    return first(text, n_words)
