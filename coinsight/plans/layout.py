"""Schemas, columns and places of the stored warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinsight import schemas
from coinsight.sources import sinks

QUARANTINE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("endpoint", T.StringType()),
    ]
)
DIM_NAMES = T.StructType(
    [
        T.StructField("SerialNumber", T.LongType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Full_Name", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month_Name", T.StringType()),
        T.StructField("run_month", T.DateType()),
    ]
)
DIM_TOP = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("FullName", T.StringType()),
        T.StructField("ScientificNotation_TotalCoinsMined", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)
DAILY_FACT = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("SNo", T.IntegerType()),
        T.StructField("Crypto", T.StringType()),
        T.StructField("Crypto_Name", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("Market_Cap", T.DoubleType()),
        T.StructField("TotalCoinsMined", T.StringType()),
        T.StructField("Day", T.StringType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("CurrentTimestamp", T.TimestampType()),
    ]
)
CHANGES = T.StructType(
    [f for f in schemas.HISTORY.fields if f.name != "run_date"]
    + [T.StructField(name, T.DoubleType()) for name, _ in schemas.CHANGE_COLUMNS]
    + [T.StructField("Date_column", T.DateType())]
)
CHANGE_ORDER = [*schemas.HISTORY_COLUMNS, "Date_column", *[name for name, _ in schemas.CHANGE_COLUMNS]]


@dataclass(frozen=True)
class Warehouse:
    """Locations of the warehouse tables under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


# Every row of a stored table has the first of these columns that the table has; the
# markers of emptied dates don't.
FILLED = ["Timestamp", "rank", "SNo", "response_id"]


def read(spark: SparkSession, path: str, schema: T.StructType, order: list[str] | None = None) -> DataFrame:
    """A stored table without the markers of emptied dates."""
    df = sinks.drop_markers(sinks.read_partitioned(spark, path, schema), next(c for c in FILLED if c in schema.names))
    return df.select(*order) if order else df
