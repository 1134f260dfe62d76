"""Token ids of a document table as Parquet files in document order.

Each row holds one document: ``doc_id``, ``n_tokens``, ``file_start`` (ids of the
same file before it) and ``ids``.  Ids are a list column with a dictionary, or
delta encoding where a dictionary does not pay; row groups and pages have a set
size, and the page indexes let a reader fetch single documents or the metadata
columns alone.  Files are numbered in ascending ``doc_id`` order, null ids first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinsight.llm.scratch import documents
from coinsight.llm.tokens import encoded

FILE_SCHEMA = "doc_id bigint, n_tokens bigint, file_start bigint, ids array<int>"

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids with an end id after each document.

    Null texts are empty documents (the end id alone).  Rows that repeat a
    ``doc_id`` are kept and stand next to each other, ordered by text.  Extra
    columns are ignored.
    """

    def encode(batches):
        total = 0
        for part, ids in encoded(batches, vocabulary, end_id):
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            starts = total + offsets[:-1]
            total += int(offsets[-1])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lengths), pa.array(starts), column], ["doc_id", "n_tokens", "file_start", "ids"])

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def _bases(files: DataFrame) -> DataFrame:
    """How many ids stand in the files before each file; reads one metadata column."""
    sizes = files.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(path).withColumn("file", F.col("_metadata.file_name"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each."""
    files = _files(spark, path)
    return files.join(_bases(files), "file").select("doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: its place, its size and the crc32 of its ids as read from the files."""

    def digest(batches):
        for batch in batches:
            column = batch.column("ids")
            values, offsets = column.values.to_numpy(zero_copy_only=False).astype("<u4"), column.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            counts = pa.array(np.diff(offsets).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("file"), batch.column("file_start"), counts, pa.array(sums, pa.int64())], ["doc_id", "file", "file_start", "n_tokens", "ids_crc32"])

    files = _files(spark, path)
    found = files.select("doc_id", "file", "file_start", "ids").mapInArrow(digest, "doc_id bigint, file string, file_start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(_bases(files), "file").select("doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")
