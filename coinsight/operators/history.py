"""Quote-history tables and table-level reports.

All functions take history rows under the warehouse names (Crypto, Currency,
Price, Market_Cap, Timestamp, Day, Month, Year).  Rows equal in Crypto, Currency
and Timestamp are copies of one quote, so "repeated rows count once" is a
de-duplication on that key: a hash shuffle on three columns, with no hot key
since each key is one quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsight import schemas
from coinsight.functions.formats import text_to_date
from coinsight.functions.stats import lower_median

KEY = ["Crypto", "Currency", "Timestamp"]
SERIES = ["Crypto", "Currency"]
ROWS_PER_TASK = 500_000


def with_run_date(history: DataFrame, name: str = "run_date") -> DataFrame:
    """Add the date of Timestamp."""
    return history.withColumn(name, text_to_date(F.col("Timestamp")))


def task_count(rows: DataFrame, times: int = 1) -> int:
    """How many partitions keep each at about ``ROWS_PER_TASK`` rows, if every row gives ``times`` rows.

    Spark sizes partitions by their compressed bytes, but quotes of one series compress
    so well that such a partition takes thirty times as much memory when it is sorted.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-times * rows.count() // ROWS_PER_TASK))


def unique_quotes(history: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """One row per (Crypto, Currency, Timestamp); copies are identical.

    With ``cluster_by`` (a prefix of the key, such as the series), rows are
    hash-partitioned by those columns first.  That partitioning already groups
    every key, so the de-duplication adds no shuffle, and a following window
    partitioned by the same columns reuses it: one shuffle instead of two.
    Rows are counted first, to bound what one task sorts.
    """
    if cluster_by:
        history = history.repartition(task_count(history), *cluster_by)
    return history.dropDuplicates(KEY)


def priced(history: DataFrame, positive: bool = False, cluster_by: list[str] | None = None) -> DataFrame:
    """Unique quotes with a price (above 0 when ``positive``)."""
    cond = F.col("Price") > 0 if positive else F.col("Price").isNotNull()
    return unique_quotes(history.where(cond), cluster_by)


def dedupe_history(history: DataFrame) -> DataFrame:
    """The history with exact duplicate rows removed (all columns, nulls equal)."""
    return history.select(*schemas.HISTORY_COLUMNS).distinct()


def duplicate_rows(history: DataFrame) -> DataFrame:
    """Every distinct row that appears more than once, with its number of copies."""
    return (
        history.groupBy(*schemas.HISTORY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def quality_report_daily(history: DataFrame) -> DataFrame:
    """Per date: rows, repeated rows, null prices, null and zero market caps.

    Rows are first grouped into distinct rows with their copy counts (a partial
    aggregate that combines map-side), then summed per date.
    """
    distinct = history.groupBy(*schemas.HISTORY_COLUMNS).agg(F.count("*").alias("_copies"))
    per_date = with_run_date(distinct, "date")
    copies = F.col("_copies")
    return per_date.groupBy("date").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        (F.sum(copies) - F.count("*")).cast("bigint").alias("duplicate_rows"),
        F.sum(F.when(F.col("Price").isNull(), copies).otherwise(0)).cast("bigint").alias("null_price"),
        F.sum(F.when(F.col("Market_Cap").isNull(), copies).otherwise(0)).cast("bigint").alias("null_market_cap"),
        F.sum(F.when(F.col("Market_Cap") == 0, copies).otherwise(0)).cast("bigint").alias("zero_market_cap"),
    )


def run_calendar(history: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last run: runs, rows, series.

    Rows are counted per series and date before they are added up per date.  Dates
    without rows come from a generated date sequence (one row per day of the span).
    """
    by_series = history.repartition(task_count(history), *SERIES)
    distinct = with_run_date(by_series.groupBy(*schemas.HISTORY_COLUMNS).agg(F.count("*").alias("_copies")), "date")
    series = distinct.groupBy("date", *SERIES).agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.min("Timestamp").alias("first_run"),
        F.max("Timestamp").alias("last_run"),
    )
    per_date = series.groupBy("date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("Crypto").isNotNull() & F.col("Currency").isNotNull()).alias("series"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
    runs = with_run_date(history.select("Timestamp").distinct(), "date").groupBy("date").agg(F.count("*").alias("runs"))
    days = runs.agg(F.sequence(F.min("date"), F.max("date")).alias("days")).select(F.explode("days").alias("date"))
    zero = F.lit(0).cast("bigint")
    return days.join(runs, "date", "left").join(per_date, "date", "left").select(
        "date",
        F.coalesce("runs", zero).alias("runs"),
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_rows", zero).alias("distinct_rows"),
        F.coalesce("series", zero).alias("series"),
        "first_run",
        "last_run",
    )


def latest_quotes(history: DataFrame) -> DataFrame:
    """Each series' last priced quote (max_by combines map-side; no sort)."""
    last = (
        history.where(F.col("Price").isNotNull())
        .groupBy(*SERIES)
        .agg(F.max_by(F.struct("Price", "Market_Cap", "Timestamp"), F.col("Timestamp")).alias("q"))
    )
    return last.select(*SERIES, "q.Price", "q.Market_Cap", "q.Timestamp")


def monthly_ohlc(history: DataFrame) -> DataFrame:
    """Monthly open, high, low, close and quote count per series."""
    q = priced(history, cluster_by=SERIES).withColumn("month", F.trunc(text_to_date(F.col("Timestamp")), "month"))
    return q.groupBy(*SERIES, "month").agg(
        F.min_by("Price", "Timestamp").alias("open"),
        F.max("Price").alias("high"),
        F.min("Price").alias("low"),
        F.max_by("Price", "Timestamp").alias("close"),
        F.count("*").alias("quotes"),
    )


def yearly_returns(history: DataFrame) -> DataFrame:
    """Return from the first to the last positive quote of each calendar year."""
    q = priced(history, positive=True, cluster_by=SERIES)
    return (
        q.groupBy(*SERIES, "Year")
        .agg(
            F.min_by("Price", "Timestamp").alias("first_price"),
            F.max_by("Price", "Timestamp").alias("last_price"),
            F.count("*").alias("quotes"),
        )
        .select(*SERIES, "Year", "first_price", "last_price",
                (F.col("last_price") / F.col("first_price") - 1).alias("ret"), "quotes")
    )


def daily_market_summary(history: DataFrame) -> DataFrame:
    """Per run and fiat currency: coins, priced rows, total and lower-median cap."""
    q = unique_quotes(history.where(F.col("Currency").isin(schemas.FIAT_CURRENCIES)))
    cap = F.when(F.col("Market_Cap") > 0, F.col("Market_Cap"))
    return (
        q.withColumn("_cap", cap)
        .groupBy("Timestamp", "Currency")
        .agg(
            F.count_distinct("Crypto").alias("coins"),
            F.count("Price").alias("priced"),
            F.sum("_cap").alias("total_market_cap"),
            lower_median("_cap").alias("median_market_cap"),
        )
    )


def series_gaps(history: DataFrame) -> DataFrame:
    """Runs each series missed between its first and last quote.

    Runs are numbered once (one row per distinct Timestamp, a small table), each
    series quote gets its run number by an equi-join, and gaps are differences
    of consecutive run numbers within the series.
    """
    runs = history.select("Timestamp").distinct()
    numbered = runs.select("Timestamp", F.row_number().over(Window.orderBy("Timestamp")).alias("idx"))
    q = history.select(*KEY).distinct().join(numbered, "Timestamp")
    w = Window.partitionBy(*SERIES).orderBy("idx")
    gaps = q.withColumn("_gap", F.col("idx") - F.lag("idx").over(w) - 1)
    return gaps.groupBy(*SERIES).agg(
        F.min("Timestamp").alias("first_ts"),
        F.max("Timestamp").alias("last_ts"),
        F.count("*").alias("present"),
        (F.max("idx") - F.min("idx") + 1 - F.count("*")).cast("bigint").alias("missed"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def rerun_conflicts(history: DataFrame) -> DataFrame:
    """Series and dates whose earliest and latest run of the day disagree."""
    q = with_run_date(unique_quotes(history, cluster_by=SERIES), "date")
    per_day = q.groupBy(*SERIES, "date").agg(
        F.count("*").alias("_runs"),
        F.min("Timestamp").alias("first_ts"),
        F.max("Timestamp").alias("last_ts"),
        F.min_by("Price", "Timestamp").alias("first_price"),
        F.max_by("Price", "Timestamp").alias("last_price"),
    )
    return per_day.where(
        (F.col("_runs") >= 2) & F.col("first_price").isNotNull() & F.col("last_price").isNotNull()
    ).select(
        *SERIES,
        "date",
        "first_ts",
        "last_ts",
        "first_price",
        "last_price",
        F.when(F.col("first_price") != 0, (F.col("last_price") - F.col("first_price")) / F.col("first_price")).alias("rel_diff"),
    )


def price_pivot_by_currency(history: DataFrame) -> DataFrame:
    """Each coin's price in the five fiat currencies per run, one column each."""
    q = history.where(F.col("Currency").isin(schemas.FIAT_CURRENCIES))
    return (
        q.groupBy("Crypto", "Timestamp")
        .pivot("Currency", schemas.FIAT_CURRENCIES)
        .agg(F.max("Price"))
        .select("Crypto", "Timestamp", *schemas.FIAT_CURRENCIES)
    )


def attach_names(history: DataFrame, dim_names: DataFrame) -> DataFrame:
    """Left join of history rows to the monthly name dimension by symbol and month."""
    h = history.withColumn("run_month", F.trunc(text_to_date(F.col("Timestamp")), "month"))
    dim = dim_names.select(F.col("Symbol").alias("Crypto"), "run_month", "Full_Name", "SerialNumber")
    return h.join(dim, ["Crypto", "run_month"], "left").select(
        *schemas.HISTORY_COLUMNS, "run_month", "Full_Name", "SerialNumber"
    )
