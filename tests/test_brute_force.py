"""Queries without reference SQL, checked against plain-Python computations."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from coinsight.plans import history_queries as hq
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def history_rows(tables_dir: str):
    con = duckdb.connect()
    return con.sql(f"SELECT * FROM read_parquet('{tables_dir}/quote_history.parquet')").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_ewma_volatility_follows_the_recursion(spark, folder):
    tables_dir = data_dir(folder)
    series = defaultdict(dict)
    for crypto, currency, price, _cap, ts, *_ in history_rows(tables_dir):
        if currency == "USD" and price is not None and price > 0:
            series[crypto][ts] = price
    expected = {}
    for crypto, points in series.items():
        v = None
        prev = None
        for ts in sorted(points):
            p = points[ts]
            if prev is not None:
                r = math.log(p / prev)
                v = r * r if v is None else 0.94 * v + 0.06 * r * r
                expected[(crypto, ts)] = math.sqrt(v)
            prev = p
    got = {(r.Crypto, r.Timestamp): r.ewma_vol for r in hq.ewma_volatility(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-15), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    tables_dir = data_dir(folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for crypto, currency, *_ in history_rows(tables_dir):
        a, b = find(crypto), find(currency)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            expected[m] = (smallest, len(members))
    got = {r.node: (r.component, r.size) for r in hq.quote_pair_components(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_coins(spark, folder):
    tables_dir = data_dir(folder)
    exact = defaultdict(set)
    for crypto, _cur, _p, _c, ts, *_ in history_rows(tables_dir):
        exact[ts[:10]].add(crypto)
    got = {str(r.date): r.coins for r in hq.approx_distinct_coins_daily(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    within5 = sum(abs(got[d] - len(s)) <= 0.05 * len(s) for d, s in exact.items())
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[d] - len(s)) <= 0.10 * len(s) for d, s in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_price_quantiles(spark, folder):
    tables_dir = data_dir(folder)
    prices = defaultdict(list)
    for _cr, currency, price, _c, ts, *_ in history_rows(tables_dir):
        if currency == "USD" and price is not None:
            prices[ts[:10]].append(price)
    for r in hq.approx_price_quantiles(spark, tables_dir).collect():
        values = sorted(prices[str(r.date)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_currencies(spark, folder):
    tables_dir = data_dir(folder)
    counts = defaultdict(int)
    rows = history_rows(tables_dir)
    for _cr, currency, *_ in rows:
        counts[currency] += 1
    total = len(rows)
    got = {r.Currency: r.rows_est for r in hq.approx_heavy_currencies(spark, tables_dir).collect()}
    for currency, n in counts.items():
        if n >= 0.01 * total:
            assert currency in got
        if n < 0.009 * total:
            assert currency not in got
    for currency, est in got.items():
        assert abs(est - counts[currency]) <= 0.001 * total


DAILY_FACT_SQL = """
WITH snap AS ({snapshots}),
top AS ({top})
SELECT s.run_date,
       CAST(row_number() OVER (PARTITION BY s.run_date ORDER BY s.Market_Cap ASC NULLS FIRST, s.Crypto, s.Currency) AS INTEGER) AS SNo,
       s.Crypto, t.FullName AS Crypto_Name, s.Currency, s.Market_Cap,
       t.ScientificNotation_TotalCoinsMined AS TotalCoinsMined, s.Day, s.Month, s.Year
FROM snap s LEFT JOIN top t ON t.run_date = s.run_date AND t.Symbol = s.Crypto
"""
