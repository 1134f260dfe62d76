"""Catalog reports and dimension jobs over a folder of landed tables.

Every function takes the session and the folder holding the landed tables and
returns a DataFrame; jobs that store a table write it under a fresh folder of
the shared storage root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinsight.operators import catalog as C
from coinsight.plans import warehouse as W
from coinsight.session import fresh_folder
from coinsight.sources import tables


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.catalog_responses(spark, tables_dir)


def build_dim_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly symbol-to-name dimension, stored by month."""
    wh = W.Warehouse(fresh_folder(spark, "dim_names"))
    return W.load_dim_names(spark, wh, _catalog(spark, tables_dir)).select(
        "run_month", "SerialNumber", "Symbol", "Full_Name", "Timestamp", "Date", "Month", "Year", "Month_Name"
    )


def build_dim_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top 50 trading coins by supply, stored by day."""
    wh = W.Warehouse(fresh_folder(spark, "dim_top"))
    return W.load_dim_top(spark, wh, _catalog(spark, tables_dir)).select(
        "run_date", "rank", "Symbol", "FullName", "ScientificNotation_TotalCoinsMined"
    )


def top_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily top-50 list, computed without storing it."""
    return C.build_dim_top(_catalog(spark, tables_dir))


def catalog_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_size(_catalog(spark, tables_dir))


def coin_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing coin dimension, stored as a table replaced in full."""
    scd = C.coin_dimension_history(_catalog(spark, tables_dir))
    path = fresh_folder(spark, "coin_dimension_history")
    scd.write.mode("overwrite").parquet(path)
    return spark.read.schema(scd.schema).parquet(path)


def trading_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.trading_status_changes(_catalog(spark, tables_dir))


def new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.new_listings(_catalog(spark, tables_dir))


def supply_growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.supply_growth_monthly(_catalog(spark, tables_dir))


def case_colliding_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_colliding_symbols(_catalog(spark, tables_dir))


def symbol_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.symbol_key_mismatch(_catalog(spark, tables_dir))


def catalog_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as of its latest run."""
    return C.catalog_as_of(_catalog(spark, tables_dir))


def catalog_attribute_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_attribute_mix(_catalog(spark, tables_dir))


def top50_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top50_churn(top_list(spark, tables_dir))


def top50_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top50_membership(top_list(spark, tables_dir))


def batch_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.batch_symbols(top_list(spark, tables_dir))


def top_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top 50 trading coins by symbol, alphabetical."""
    return C.top_by_attribute(_catalog(spark, tables_dir))
