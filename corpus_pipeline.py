"""Turns a table of raw documents into packed training sequences.

Every stage is a function of (spark, docs, tables_dir) that returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsight.llm import benchmark_leaks, language, near_duplicates, packing, pseudonyms
from coinsight.llm.queries import PSEUDONYM_KEY
from coinsight.llm.scratch import Scratch
from coinsight.llm.tokens import read_vocabulary


def recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language or in an unlearned script; set ``lang`` to the recognised one."""
    return language.keep_recognised(docs, language.learn(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    later = near_duplicates.near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    # Rows that repeat a doc_id are copies as well; those without one can't be told apart and stay.
    row = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    return docs.join(later, "doc_id", "left_anti").withColumn("_row", row).dropDuplicates(["_row"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by linked pseudonyms."""
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("language", recognised_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
