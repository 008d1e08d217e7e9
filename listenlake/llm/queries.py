"""The subpackage's operators over a folder of tables, with their results in short columns."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm import boilerplate, contamination, mixing, near_copies, prefix_counts, quality, secrets, token_files, toxicity
from listenlake.session import require_checkpoint_dir
from listenlake.sources.tables import read_table

LIKELY = 0.7
TOKEN_LIMIT = 2048
END_ID = 2


def tokenizer_path() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder beside the session's checkpoints, which all machines share."""
    return f"{require_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of every third one."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    seen = ~in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.train_toxicity(docs.where(seen), labels.where(seen))
    score = toxicity.toxicity_score(docs, model)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= LIKELY).cast("int")))


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(read_table(spark, tables, "documents"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and report each record as read back."""
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), tokenizer_path(), folder, END_ID)
    return token_files.read_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every page without its site's boilerplate lines."""
    return boilerplate.drop_site_lines(read_table(spark, tables, "pages"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned without the labels of every fourth one."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    scores = quality.score_quality(docs, labels.where(~in_fold(F.col("doc_id"), 4, 2)))
    return (scores.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= LIKELY).cast("int")))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold verbatim passages of benchmark items, and how much of them."""
    found = contamination.find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return (prefix_counts.prefix_token_counts(read_table(spark, tables, "documents"), tokenizer_path())
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def secret_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document by kind, with their places."""
    found = secrets.find_secrets(read_table(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    base = F.filter("spans", lambda span: span["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
