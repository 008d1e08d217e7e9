"""From raw documents to token files: the stages of a training corpus, one after another.

Each stage takes the session, what its predecessor kept and the folder of raw
tables, and returns what it keeps. ``run`` applies them all, writing every
stage's result to the checkpoint folder, so a stage starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake.llm import contamination, mixing, near_copies, queries, token_files, toxicity
from listenlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are likely toxic."""
    score = toxicity.toxicity_score(docs, toxicity.train_toxicity(docs, read_table(spark, tables, "labels")))
    return docs.where(score("text") < queries.LIKELY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of every class of near copies."""
    return near_copies.keep_first_copies(docs, near_copies.near_copy_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return contamination.drop_matches(docs, read_table(spark, tables, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and cut the sources to their target shares."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the mixed documents as token files and return their offset index."""
    folder = queries.shared_folder(spark, "corpus")
    token_files.write_token_files(docs, queries.tokenizer_path(), folder, queries.END_ID)
    return token_files.read_index(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = queries.shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
