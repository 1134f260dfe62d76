"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from coinsight.plans import catalog_queries as cq
from coinsight.plans import history_queries as hq
from coinsight.reference_sql import reference_queries
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

QUERIES = {
    "load_legacy_history": hq.load_legacy_history,
    "dedupe_history": hq.dedupe_history,
    "duplicate_history_rows": hq.duplicate_history_rows,
    "quality_report_daily": hq.quality_report_daily,
    "run_calendar": hq.run_calendar,
    "latest_quotes": hq.latest_quotes,
    "monthly_ohlc": hq.monthly_ohlc,
    "yearly_returns": hq.yearly_returns,
    "daily_market_summary": hq.daily_market_summary,
    "series_gaps": hq.series_gaps,
    "rerun_conflicts": hq.rerun_conflicts,
    "price_pivot_by_currency": hq.price_pivot_by_currency,
    "daily_price_panel": hq.daily_price_panel,
    "change_signal_strength": hq.change_signal_strength,
    "aggregated_fact": hq.aggregated_fact,
    "cumulative_returns": hq.cumulative_returns,
    "moving_averages": hq.moving_averages,
    "rolling_volatility": hq.rolling_volatility,
    "max_drawdown": hq.max_drawdown,
    "stale_prices": hq.stale_prices,
    "price_spikes": hq.price_spikes,
    "top_movers_daily": hq.top_movers_daily,
    "flagship_dominance": hq.flagship_dominance,
    "implied_fx_rates": hq.implied_fx_rates,
    "cross_rate_consistency": hq.cross_rate_consistency,
    "build_price_changes": hq.build_price_changes,
    "calendar_changes": hq.calendar_changes,
    "market_cap_index": hq.market_cap_index,
    "rolling_beta_vs_flagship": hq.rolling_beta_vs_flagship,
    "return_correlation": hq.return_correlation,
    "attach_names": hq.attach_names,
    "asof_enrich_history": hq.asof_enrich_history,
    "build_dim_names": cq.build_dim_names,
    "build_dim_top": cq.build_dim_top,
    "catalog_size": cq.catalog_size,
    "new_listings": cq.new_listings,
    "symbol_key_mismatch": cq.symbol_key_mismatch,
    "trading_status_changes": cq.trading_status_changes,
    "case_colliding_symbols": cq.case_colliding_symbols,
    "catalog_as_of": cq.catalog_as_of,
    "supply_growth_monthly": cq.supply_growth_monthly,
    "coin_dimension_history": cq.coin_dimension_history,
    "catalog_attribute_mix": cq.catalog_attribute_mix,
    "top50_churn": cq.top50_churn,
    "top50_membership": cq.top50_membership,
    "batch_symbols": cq.batch_symbols,
    "top_by_attribute": cq.top_by_attribute,
}

REFERENCE = reference_queries()
CASES = sorted(name for name in REFERENCE if name in QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, name, folder):
    tables_dir = data_dir(folder)
    df = QUERIES[name](spark, tables_dir)
    ref_cols, ref_rows = duckdb_rows(tables_dir, REFERENCE[name])
    assert_same_rows(df.collect(), df.columns, ref_rows, ref_cols, label=f"{name}@{folder}")
