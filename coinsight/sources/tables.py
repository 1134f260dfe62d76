"""Readers for the landed tables.

Each reader takes the path of one table (a Parquet file or folder) and applies
the declared schema, so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsight import schemas

CATALOG = "catalog_responses"
QUOTES = "quote_responses"
LEGACY = "quote_history"
LATE_CATALOG = "catalog_backfills"
LATE_QUOTES = "quote_backfills"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one landed table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed API responses: one row per catalog page or quote batch."""
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def read_legacy_history(spark: SparkSession, path: str) -> DataFrame:
    """The appended quote history with its landed column names."""
    return spark.read.schema(schemas.LEGACY_HISTORY).parquet(path)


def rename_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy history columns under the warehouse names (Crypto, ..., Year)."""
    return legacy.select([F.col(src).alias(dst) for src, dst in schemas.HISTORY_NAMES.items()])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The legacy history under the warehouse column names."""
    return rename_legacy(read_legacy_history(spark, path))


def catalog_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, table_path(tables_dir, CATALOG))


def quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, table_path(tables_dir, QUOTES))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, table_path(tables_dir, LEGACY))


def _read_late(spark: SparkSession, path: str) -> DataFrame:
    """Responses that landed late for older days; their page and batch numbers are stored wider."""
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RESPONSES.fields]
    return spark.read.schema(schemas.LATE_RESPONSES).parquet(path).select(*columns)


def late_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_late(spark, table_path(tables_dir, LATE_CATALOG))


def late_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_late(spark, table_path(tables_dir, LATE_QUOTES))
