"""Binary files of token ids, framed with lengths and checksums, and their offset index.

A record is written as

    8 bytes   length of the payload, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    payload   1 byte: bytes per id (2 or 4); 1 byte: 1 if the document has an id;
              8 bytes: the document's id, signed; then the token ids
    4 bytes   masked CRC-32 of the payload
    1 byte    newline

all of it little-endian. Files are written through Spark's own writer, so a
task that is lost and run again leaves no partial or double records.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.llm.vocabulary import text_encoder

HEAD = struct.Struct("<QI")
ABOUT = struct.Struct("<BBq")
CHECK = struct.Struct("<I")
INDEX_SCHEMA = ("file string, offset bigint, n_bytes bigint, doc_id bigint, tokens_before bigint, "
                "n_tokens bigint, ids_crc32 bigint")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay apart."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record, without the closing newline."""
    payload = ABOUT.pack(width, doc_id is not None, doc_id or 0) + ids
    length = struct.pack("<Q", len(payload))
    return length + CHECK.pack(masked_crc(length)) + payload + CHECK.pack(masked_crc(payload))


def read_record(data: bytes | memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and next offset of the record at ``offset``; damaged records raise."""
    length, check = HEAD.unpack_from(data, offset)
    start = offset + HEAD.size
    payload = data[start:start + length]
    if masked_crc(data[offset:offset + 8]) != check or masked_crc(payload) != CHECK.unpack_from(data, start + length)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    width, known, doc_id = ABOUT.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=ABOUT.size)
    return (doc_id if known else None), ids, start + length + CHECK.size + 1


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int,
                      file_records: int = 20_000) -> None:
    """Encode every text and write the records to ``folder``/records in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``. ``end_id`` closes each document, so a
    NULL or empty text is a record of that id alone. Rows without a ``doc_id``
    come first. A file holds at most ``file_records`` records, since readers take
    files whole. The offset index is written to ``folder``/index.
    """
    @F.pandas_udf("binary")
    def record(ids: pd.Series, texts: pd.Series) -> pd.Series:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        return pd.Series([frame(None if doc_id is None else int(doc_id), encoder.encode(text) + end,
                                encoder.dtype.itemsize) for doc_id, text in zip(ids, texts, strict=True)])

    # Ids travel as text: a whole number with gaps would reach pandas as a rounded float.
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    (ordered.select(record(F.col("doc_id").cast("string"), "text").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", file_records).text(f"{folder}/records"))
    index_records(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of ``folder`` back and list where it lies and what it holds."""
    schema = pa.schema([("file", pa.string()), *[(name, pa.int64()) for name in (
        "offset", "n_bytes", "doc_id", "tokens_before", "n_tokens", "ids_crc32")]])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = read_record(data, offset)
                    rows.append((file.as_py(), offset, after - offset, doc_id, before, len(ids),
                                 zlib.crc32(ids.astype("<u4"))))
                    offset, before = after, before + len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in
                     zip(zip(*rows, strict=True) if rows else [[]] * len(schema), schema, strict=True)], schema=schema)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
            .select("path", "content").mapInArrow(entries, INDEX_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index with ``start``, the number of ids in all documents before each one."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row a file: the running total over files is small whatever the corpus holds.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"), F.min("doc_id").alias("_first"),
                                      F.count_if(F.col("doc_id").isNull()).alias("_nameless"))
    order = Window.orderBy(F.col("_nameless").desc(), "_first", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("_tokens").over(order), F.lit(0)).alias("_start"))
    return (index.join(starts, "file")
            .withColumn("start", (F.col("_start") + F.col("tokens_before")).cast("bigint")).drop("_start"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` as ``doc_id`` and ``ids``, read back from its records."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = partial(pa.RecordBatch.from_arrays, names=["doc_id", "ids"])
        for batch in batches:
            for content in batch.column("content"):
                data, offset = memoryview(content.as_buffer()), 0
                while offset < len(data):
                    doc_id, ids, offset = read_record(data, offset)
                    yield make([pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))])

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
            .select("content").mapInArrow(documents, "doc_id bigint, ids array<bigint>"))
