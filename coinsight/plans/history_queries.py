"""History analytics over a folder of landed tables.

Each function reads the appended quote history under the warehouse column names
and returns one report.  Jobs that store a table write under a fresh folder of
the shared storage root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinsight import schemas
from coinsight.operators import asof, catalog, graph, history, market, series, sketches
from coinsight.plans import warehouse as W
from coinsight.session import fresh_folder
from coinsight.sources import sinks, tables


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.history(spark, tables_dir)


def load_legacy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the appended history under the warehouse names, by run date."""
    wh = W.Warehouse(fresh_folder(spark, "legacy_history"))
    legacy = tables.read_legacy_history(spark, tables.table_path(tables_dir, tables.LEGACY))
    return W.load_legacy_history(spark, wh, legacy)


def build_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven row-horizon price changes over the whole history; replaces the table."""
    wh = W.Warehouse(fresh_folder(spark, "price_changes"))
    return W.load_price_changes(spark, wh, _history(spark, tables_dir))


def calendar_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.calendar_changes(_history(spark, tables_dir))


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without exact copies, stored by date of Timestamp."""
    rows = history.with_run_date(history.dedupe_history(_history(spark, tables_dir)))
    stored = sinks.store_partitions(rows, fresh_folder(spark, "dedupe_history"), "run_date")
    return stored.select(*schemas.HISTORY_COLUMNS)


def duplicate_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.duplicate_rows(_history(spark, tables_dir))


def quality_report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.quality_report_daily(_history(spark, tables_dir))


def run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.run_calendar(_history(spark, tables_dir))


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_quotes(_history(spark, tables_dir))


def monthly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_ohlc(_history(spark, tables_dir))


def yearly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.yearly_returns(_history(spark, tables_dir))


def daily_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_market_summary(_history(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.series_gaps(_history(spark, tables_dir))


def rerun_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rerun_conflicts(_history(spark, tables_dir))


def price_pivot_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_pivot_by_currency(_history(spark, tables_dir))


def daily_price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_price_panel(_history(spark, tables_dir))


def change_signal_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.change_signal_strength(_history(spark, tables_dir))


def aggregated_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly market cap by category and algorithm, stored by month."""
    responses = W.validated(tables.catalog_responses(spark, tables_dir), "catalog")
    sums = market.aggregated_fact(_history(spark, tables_dir), catalog.monthly_attributes(responses))
    return sinks.store_partitions(sums, fresh_folder(spark, "aggregated_fact"), "run_month")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.moving_averages(_history(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rolling_volatility(_history(spark, tables_dir))


def cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.cumulative_returns(_history(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.max_drawdown(_history(spark, tables_dir))


def stale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.stale_prices(_history(spark, tables_dir))


def price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.price_spikes(_history(spark, tables_dir))


def ewma_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.ewma_volatility(_history(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_movers_daily(_history(spark, tables_dir))


def flagship_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.flagship_dominance(_history(spark, tables_dir))


def implied_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.implied_fx_rates(_history(spark, tables_dir))


def cross_rate_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.cross_rate_consistency(_history(spark, tables_dir))


def market_cap_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_cap_index(_history(spark, tables_dir))


def rolling_beta_vs_flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.rolling_beta(_history(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.return_correlation(_history(spark, tables_dir))


def approx_distinct_coins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_coins_daily(_history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(_history(spark, tables_dir))


def approx_heavy_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_currencies(_history(spark, tables_dir))


def quote_pair_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.quote_pair_components(_history(spark, tables_dir))


def attach_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with the monthly name dimension attached by symbol and month."""
    dim = catalog.build_dim_names(tables.catalog_responses(spark, tables_dir))
    return history.attach_names(_history(spark, tables_dir), dim)


def asof_enrich_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with the name and supply from the latest earlier catalog run."""
    entries = catalog.entries(tables.catalog_responses(spark, tables_dir))
    return asof.asof_enrich_history(_history(spark, tables_dir), entries)
