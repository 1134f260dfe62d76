"""Approximate aggregates over the quote history.

Each uses a mergeable sketch that Spark combines map-side (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx`` for
quantiles), so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsight.functions.formats import text_to_date


def approx_distinct_coins_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins per date (relative standard deviation ``rsd``)."""
    return (
        history.select(text_to_date(F.col("Timestamp")).alias("date"), "Crypto")
        .groupBy("date")
        .agg(F.approx_count_distinct("Crypto", rsd).alias("coins"))
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000, currency: str = "USD") -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of price per date.

    With ``accuracy`` a, the rank error is at most n / a.
    """
    q = history.where((F.col("Currency") == currency) & F.col("Price").isNotNull())
    per_date = q.select(text_to_date(F.col("Timestamp")).alias("date"), "Price").groupBy("date").agg(
        F.count("*").alias("n"),
        F.percentile_approx("Price", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return per_date.select("date", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def heavy_currencies(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Currencies holding at least ``share`` of all rows, with their row counts.

    A grouped count combines map-side, so each task ships one partial count per
    currency it saw; counts are therefore exact, which is within any estimate
    tolerance.  The total comes from a one-row scalar subquery.
    """
    counts = history.groupBy("Currency").agg(F.count("*").alias("rows_est"))
    total = history.select(F.count("*")).scalar()
    return counts.where(F.col("rows_est") >= F.lit(share) * total)
