"""Per-series window analytics over the quote history.

A series is (Crypto, Currency).  Every window here is partitioned by the series,
so work spreads over all series; the flagship coin's rows are split across its
many counter-currency series.  A series holds at most one row per run, so even
the longest one stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinsight import schemas
from coinsight.functions.formats import text_to_date
from coinsight.functions.stats import log_return
from coinsight.operators.history import SERIES, priced


def _by_series(*order: str) -> Window:
    return Window.partitionBy(*SERIES).orderBy(*order)


def build_price_changes(history: DataFrame, horizons=schemas.CHANGE_COLUMNS) -> DataFrame:
    """Price minus the price n rows earlier in the series, for each horizon.

    Rows are ordered by (Date_column, Timestamp, Price, Market_Cap), nulls first; what
    still ties is identical, so the result does not depend on its order.  All horizons share one window
    specification and so plan as one sort and one Window operator.
    """
    h = history.select(*schemas.HISTORY_COLUMNS).withColumn("Date_column", text_to_date(F.col("Timestamp")))
    w = _by_series("Date_column", "Timestamp", "Price", "Market_Cap")
    return h.withColumns({name: F.col("Price") - F.lag("Price", n).over(w) for name, n in horizons})


def calendar_changes(history: DataFrame, horizons=schemas.CHANGE_COLUMNS) -> DataFrame:
    """Price minus the series' latest price dated exactly n calendar days earlier.

    One row per series and date carries that date's latest price; a range frame
    of exactly ``[-n, -n]`` days over it finds the reference price, and the
    result is joined back to every history row of the date.
    """
    h = history.select(*schemas.HISTORY_COLUMNS).withColumn("Date_column", text_to_date(F.col("Timestamp")))
    daily = h.groupBy(*SERIES, "Date_column").agg(F.max_by("Price", "Timestamp").alias("_ref"))
    day_w = Window.partitionBy(*SERIES).orderBy(F.unix_date("Date_column"))
    refs = daily.select(
        *SERIES,
        "Date_column",
        *[F.first("_ref").over(day_w.rangeBetween(-n, -n)).alias(f"_ref_{n}") for _, n in horizons],
    )
    joined = h.join(refs, [*SERIES, "Date_column"], "left")
    return joined.select(
        *schemas.HISTORY_COLUMNS,
        "Date_column",
        *[(F.col("Price") - F.col(f"_ref_{n}")).alias(name) for name, n in horizons],
    )


def daily_price_panel(history: DataFrame) -> DataFrame:
    """A price for every calendar day between a series' first and last quote.

    Days without a quote carry the latest one forward; ``days_old`` is its age in days.
    """
    q = priced(history, cluster_by=SERIES).withColumn("_quoted", text_to_date(F.col("Timestamp")))
    daily = q.groupBy(*SERIES, "_quoted").agg(F.max_by(F.struct("Price", "Market_Cap"), "Timestamp").alias("_last"))
    until = F.coalesce(F.date_sub(F.lead("_quoted").over(_by_series("_quoted")), 1), F.col("_quoted"))
    days = daily.withColumn("_until", until).withColumn("day", F.explode(F.sequence("_quoted", "_until")))
    return days.select(*SERIES, "day", "_last.Price", "_last.Market_Cap", F.date_diff("day", "_quoted").alias("days_old"))


def moving_averages(history: DataFrame) -> DataFrame:
    """Seven- and thirty-row moving averages of price, null until enough rows."""
    q = priced(history, cluster_by=SERIES)
    w = _by_series("Timestamp")
    n = F.row_number().over(w)

    def mean_of_last(k: int) -> Column:
        return F.when(n >= k, F.avg("Price").over(w.rowsBetween(-(k - 1), 0)))

    return q.select(*SERIES, "Timestamp", "Price", mean_of_last(7).alias("ma_7"), mean_of_last(30).alias("ma_30"))


def with_log_returns(history: DataFrame, partition=SERIES) -> DataFrame:
    """Unique positive quotes with r = ln(Price / previous Price) in the partition."""
    q = priced(history, positive=True, cluster_by=list(partition))
    w = Window.partitionBy(*partition).orderBy("Timestamp")
    return q.withColumn("r", log_return(F.col("Price"), F.lag("Price").over(w)))


def rolling_volatility(history: DataFrame, rows: int = 30) -> DataFrame:
    """Sample standard deviation of the last ``rows`` log returns, when all exist."""
    q = with_log_returns(history)
    frame = _by_series("Timestamp").rowsBetween(-(rows - 1), 0)
    vol = F.when(F.count("r").over(frame) == rows, F.stddev_samp("r").over(frame))
    return q.select(*SERIES, "Timestamp", vol.alias(f"vol_{rows}"))


def cumulative_returns(history: DataFrame) -> DataFrame:
    """Return of every positive quote since the series' first one."""
    q = priced(history, positive=True, cluster_by=SERIES)
    w = _by_series("Timestamp").rowsBetween(Window.unboundedPreceding, 0)
    return q.select(
        *SERIES,
        "Timestamp",
        F.first("Timestamp").over(w).alias("base_ts"),
        (F.col("Price") / F.first("Price").over(w) - 1).alias("cum_return"),
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall per series, with the peak and trough times.

    One window pass gives the running peak and, per row, the earliest time that
    peak was reached; an aggregate then picks the deepest row (earliest on ties).
    """
    q = priced(history, positive=True, cluster_by=SERIES)
    upto = _by_series("Timestamp").rowsBetween(Window.unboundedPreceding, 0)
    before = _by_series("Timestamp").rowsBetween(Window.unboundedPreceding, -1)
    prev_peak = F.max("Price").over(before)
    new_peak = prev_peak.isNull() | (F.col("Price") > prev_peak)
    rows = q.select(
        *SERIES,
        "Timestamp",
        (1 - F.col("Price") / F.max("Price").over(upto)).alias("dd"),
        F.last(F.when(new_peak, F.col("Timestamp")), ignorenulls=True).over(upto).alias("peak_at"),
    )
    deepest = rows.groupBy(*SERIES).agg(
        F.min_by(F.struct("dd", "Timestamp", "peak_at"), F.struct((-F.col("dd")).alias("d"), F.col("Timestamp"))).alias("m")
    )
    has_fall = F.col("m.dd") > 0
    return deepest.select(
        *SERIES,
        F.greatest(F.col("m.dd"), F.lit(0.0)).alias("max_drawdown"),
        F.when(has_fall, F.col("m.peak_at")).alias("peak_ts"),
        F.when(has_fall, F.col("m.Timestamp")).alias("trough_ts"),
    )


def stale_prices(history: DataFrame, min_rows: int = 5) -> DataFrame:
    """Stretches of at least ``min_rows`` consecutive rows with the same price."""
    q = priced(history, cluster_by=SERIES)
    w = _by_series("Timestamp")
    changed = F.coalesce(F.col("Price") != F.lag("Price").over(w), F.lit(True))
    stretches = q.withColumn("_s", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        stretches.groupBy(*SERIES, "_s")
        .agg(
            F.min("Timestamp").alias("start_ts"),
            F.max("Timestamp").alias("end_ts"),
            F.first("Price").alias("Price"),
            F.count("*").alias("length"),
        )
        .where(F.col("length") >= min_rows)
        .drop("_s")
    )


def price_spikes(history: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Log returns far from the series' median move, scaled by its median deviation."""
    r = with_log_returns(history.dropna(subset=SERIES)).where(F.col("r").isNotNull())
    series = Window.partitionBy(*SERIES)
    dev = r.withColumn("_dev", F.abs(F.col("r") - F.median("r").over(series)))
    return (
        dev.withColumn("mad", F.median("_dev").over(series))
        .where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad")))
        .select(*SERIES, "Timestamp", "r", (F.col("_dev") / F.col("mad")).alias("score"))
    )


EWMA_BLOCK = 1000


def ewma_volatility(history: DataFrame, lam: float = 0.94, currency: str = "USD") -> DataFrame:
    """Exponentially weighted volatility of log returns per coin.

    The recursion is v_j = lam * v_(j-1) + (1 - lam) * r_j^2, started at v_1 = r_1^2.
    Series are cut into blocks of ``EWMA_BLOCK`` returns.  Within a block v is a running
    sum with weights relative to the block's start, which stay finite; the last value
    of each block is then carried through the blocks behind it.
    """
    q = with_log_returns(history.where(F.col("Currency") == currency), ["Crypto"]).where(F.col("r").isNotNull())
    j = F.row_number().over(Window.partitionBy("Crypto").orderBy("Timestamp")) - 1
    q = q.withColumn("_j", j).withColumn("_b", F.floor(F.col("_j") / EWMA_BLOCK)).withColumn("_i", F.col("_j") % EWMA_BLOCK)
    coef = F.when(F.col("_j") == 0, F.lit(1.0)).otherwise(F.lit(1.0 - lam))
    term = coef * F.exp(-F.col("_i") * F.lit(math.log(lam))) * F.col("r") * F.col("r")
    block = Window.partitionBy("Crypto", "_b").orderBy("Timestamp").rowsBetween(Window.unboundedPreceding, 0)
    own = q.select("Crypto", "Timestamp", "_b", "_i", (F.exp(F.col("_i") * F.lit(math.log(lam))) * F.sum(term).over(block)).alias("_v"))

    ends = own.groupBy("Crypto", "_b").agg(F.max_by("_v", "_i").alias("_end"))
    ends = ends.groupBy("Crypto").agg(F.array_sort(F.collect_list(F.struct("_b", "_end"))).alias("_ends"))
    carried = F.aggregate(
        "_ends", F.array(F.lit(0.0)), lambda done, e: F.concat(done, F.array(e["_end"] + F.element_at(done, -1) * F.lit(lam**EWMA_BLOCK)))
    )
    before = ends.select("Crypto", F.posexplode(carried).alias("_b", "_before"))
    v = F.col("_v") + F.exp((F.col("_i") + 1) * F.lit(math.log(lam))) * F.col("_before")
    return own.join(before, ["Crypto", "_b"]).select("Crypto", "Timestamp", F.sqrt(v).alias("ewma_vol"))
