"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from coinsight.operators import catalog as C
from coinsight.operators import history as H
from coinsight.operators import series as S
from coinsight.sources import tables
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def operators(text: str, name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name}\b.*$", text, flags=re.M)


def test_all_seven_lags_share_one_shuffle_and_one_window(spark):
    df = S.build_price_changes(tables.history(spark, data_dir("sf0.001")))
    text = plan(df)
    assert len(operators(text, "Window")) == 1
    exchanges = re.findall(r"Arguments: (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", text)
    assert len(exchanges) == 1 and exchanges[0].startswith("hashpartitioning(Crypto")


def test_daily_top_list_keeps_k_rows_per_task_before_the_shuffle(spark):
    df = C.build_dim_top(tables.catalog_responses(spark, data_dir("sf0.001")))
    text = plan(df)
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BatchEvalPython" not in text
    assert len(operators(text, "ArrowEvalPython")) == 1


def test_history_scans_read_only_the_columns_they_use(spark):
    df = H.latest_quotes(tables.history(spark, data_dir("sf0.001")))
    text = plan(df)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "run_day" not in schema and "run_year" not in schema
    assert "IsNotNull(price)" in text


def test_series_reports_do_not_gather_rows_into_one_task(spark):
    history = tables.history(spark, data_dir("sf0.001"))
    for df in (S.rolling_volatility(history), S.max_drawdown(history), H.monthly_ohlc(history), H.daily_market_summary(history)):
        assert "SinglePartition" not in plan(df)


def test_series_reports_shuffle_the_history_once(spark):
    history = tables.history(spark, data_dir("sf0.001"))
    for df in (S.rolling_volatility(history), S.moving_averages(history), H.monthly_ohlc(history), S.max_drawdown(history)):
        text = plan(df)
        exchanges = re.findall(r"Arguments: (hashpartitioning\([^)]*\))", text)
        assert exchanges and all(e.startswith("hashpartitioning(Crypto") for e in exchanges), exchanges


BY_SERIES = [
    S.stale_prices,
    S.daily_price_panel,
    H.yearly_returns,
    H.monthly_ohlc,
    H.rerun_conflicts,
    S.cumulative_returns,
    S.max_drawdown,
    S.moving_averages,
    S.rolling_volatility,
    S.price_spikes,
]


@pytest.mark.parametrize("report", BY_SERIES, ids=lambda f: f.__name__)
def test_series_reports_use_more_tasks_for_more_rows(spark, monkeypatch, report):
    history = tables.history(spark, data_dir("sf0.001")).where("Price > 0")
    monkeypatch.setattr(H, "ROWS_PER_TASK", 100)
    assert report(history).rdd.getNumPartitions() >= history.count() // 100


def test_reports_by_date_use_more_tasks_for_more_rows(spark, monkeypatch):
    history = tables.history(spark, data_dir("sf0.001"))
    monkeypatch.setattr(H, "ROWS_PER_TASK", 100)
    assert re.search(rf"hashpartitioning\(Crypto#\d+, Currency#\d+, {-(-history.count() // 100)}\)", plan(H.run_calendar(history)))
