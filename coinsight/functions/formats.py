"""Scalar column functions: date labels, number formatting and column names."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def timestamp_text(ts: Column) -> Column:
    """A timestamp as text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, TIMESTAMP_TEXT)


def text_to_date(text: Column) -> Column:
    """Date of a ``yyyy-MM-dd HH:mm:ss`` text; null (not an error) on bad text."""
    return F.to_date(F.try_to_timestamp(text, F.lit(TIMESTAMP_TEXT)))


def text_to_timestamp(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone."""
    return F.to_timestamp_ntz(text, F.lit(TIMESTAMP_TEXT))


def epoch_seconds(column: str) -> Column:
    """Seconds since 1970-01-01 of a timestamp-without-zone column, read as UTC."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from column ``start`` to column ``end``."""
    return F.expr(f"timestampdiff(SECOND, `{start}`, `{end}`)")


def run_labels(ts: Column) -> dict[str, Column]:
    """Unpadded day text, three-letter English month and year of a run time."""
    return {
        "Day": F.date_format(ts, "d"),
        "Month": F.date_format(ts, "MMM"),
        "Year": F.year(ts).cast("bigint"),
    }


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Month number, year and full English month name of a run time."""
    return {
        "Month": F.month(ts).cast("int"),
        "Year": F.year(ts).cast("int"),
        "Month_Name": F.date_format(ts, "MMMM"),
    }


def period_labels(ts: Column) -> dict[str, Column]:
    """Partition keys of a run and their text labels.

    ``run_date`` and ``run_month`` (first day of the month) partition the stored
    tables; ``month_label`` (``January2025``) and ``day_label`` (``2025/Jan/5``)
    are the readable forms of the same periods.
    """
    return {
        "run_date": F.to_date(ts),
        "run_month": F.trunc(ts, "month"),
        "month_label": F.date_format(ts, "MMMMyyyy"),
        "day_label": F.date_format(ts, "yyyy/MMM/d"),
    }


def scientific_notation(values: Column) -> Column:
    """Format numbers as ``d.dddddde+XX``, rounding the exact double half to even.

    Java's ``%e`` rounds the decimal expansion half up and differs on some values
    (12345665 gives 1.234567e+07 instead of 1.234566e+07), so this runs Python's
    formatting in a vectorised pandas UDF.  Apply it after a top-k so it sees few
    rows.  The UDF is built here so that it ships to executors by value.
    """

    def format_scientific(batch: pd.Series) -> pd.Series:
        return batch.map(lambda v: None if v is None or math.isnan(v) else f"{v:e}").astype(object)

    return F.pandas_udf(format_scientific, T.StringType())(values)
