"""Loads into an existing warehouse equal one full build.

Quote rows below are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from coinsight.operators.series import build_price_changes
from coinsight.plans import warehouse as W
from coinsight.sources import sinks, tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _rows(spark, points):
    data = [
        (coin, cur, price, None, ts, str(int(ts[8:10])), "Jan", int(ts[:4]))
        for coin, cur, ts, price in points
    ]
    df = spark.createDataFrame(data, "Crypto string, Currency string, Price double, Market_Cap double, Timestamp string, "
                                     "Day string, Month string, Year bigint")
    return df.withColumn("run_date", F.to_date(F.substring("Timestamp", 1, 10)))


def _series(coin, start_day, days, price0):
    first = dt.date(2023, 1, 1)
    return [
        (coin, "USD", f"{first + dt.timedelta(days=d)} 11:00:00", price0 + (d * 7919) % 113)
        for d in range(start_day, start_day + days)
    ]


def test_daily_loads_equal_one_full_build(spark):
    folder, now = data_dir("sf0.001"), dt.datetime(2025, 2, 1)
    catalog, quotes = tables.catalog_responses(spark, folder), tables.quote_responses(spark, folder)
    days = [r[0] for r in quotes.select(F.to_date("run_ts").alias("day")).distinct().orderBy(F.desc("day")).limit(2).collect()][::-1]
    full, daily = (W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    built = W.build_warehouse(spark, folder, full.root, now=now)
    W.build_warehouse(spark, folder, daily.root, now=now, before=days[0])
    reports = []
    for first, last in [(days[0], days[0]), (days[1], dt.date(9999, 1, 1)), (days[0], dt.date(9999, 1, 1))]:
        loaded = F.to_date("run_ts").between(F.lit(first), F.lit(last))
        report = W.load_days(spark, daily, catalog.where(loaded), quotes.where(loaded), now=now)
        reports.append(report.collect())
    stored = {
        "dim_names": W.DIM_NAMES, "dim_top": W.DIM_TOP, "quarantine": W.QUARANTINE, "daily_fact": W.DAILY_FACT,
        "quotes_history": W.schemas.HISTORY, "quotes_daily": W.schemas.HISTORY, "price_changes": W.CHANGES,
    }
    for name, schema in stored.items():
        a, b = W.read(spark, daily.path(name), schema), W.read(spark, full.path(name), schema)
        assert_same_rows(a.collect(), a.columns, b.collect(), b.columns, label=name)
    assert_same_rows(reports[0] + reports[1], report.columns, reports[2], report.columns, label="report")
    new = built["daily_fact"].where(F.col("run_date") >= F.lit(days[0])).select("run_date", "SNo", "Crypto", "Market_Cap")
    assert_same_rows([r[:3] + (r.Market_Cap,) for r in reports[2]], new.columns, new.collect(), new.columns, label="ranks")
    assert any(r.Price_Change_24Hours is not None for r in reports[2])


def test_stored_day_shows_coins_without_quotes(spark):
    wh = W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    day = dt.date(2024, 5, 3)
    top = spark.createDataFrame([(1, "ABC", "Abc", "1", day), (2, "abc", "Other", "2", day), (3, None, "None", "3", day), (1, "ABC", "Abc", "1", dt.date(2024, 5, 2))], W.DIM_TOP)
    sinks.replace_partitions(top, wh.path("dim_top"), "run_date")
    quotes = _rows(spark, [("ABC", "USD", "2024-05-03 15:00:00", 5.0), ("ABC", "USD", "2024-05-03 15:00:00", 6.0), ("ABC", "USD", "2024-05-02 15:00:00", 7.0)])
    sinks.replace_partitions(quotes, wh.path("quotes_daily"), "run_date")
    got = [(r["rank"], r.Price) for r in W.stored_day_report(spark, wh).orderBy("rank", "Price").collect()]
    assert got == [(1, 5.0), (1, 6.0), (2, None), (3, None)]
    assert W.stored_day_report(spark, wh, dt.date(2020, 1, 1)).count() == 0


def _responses(spark, day: str, hour: int, catalog: dict, prices: dict, first_id: int):
    """Made-up responses of one run: a catalog page and a quote batch."""
    run = dt.datetime.fromisoformat(f"{day} {hour:02d}:00:00")
    data = {s: {"Symbol": s, "CoinName": s, "FullName": s, "IsTrading": trading, "TotalCoinsMined": 5} for s, trading in catalog.items()}
    raw = {s: {"USD": {"PRICE": p, "MKTCAP": 10 * p}} for s, p in prices.items()}
    bodies = [json.dumps({"Data": data}), json.dumps({"RAW": raw})]
    return [spark.createDataFrame([(first_id, run, 0, 200, body, run + dt.timedelta(minutes=5))], W.schemas.RESPONSES) for body in bodies]


def _started(spark, days: int, runs: int = 1):
    """A warehouse with a history of so many days from 2023-01-01 on, each with so many runs."""
    wh = W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    points = _series("ABC", 0, days, 100.0)
    rows = _rows(spark, [(coin, cur, f"{ts[:11]}{hour:02d}:00:00", price + hour) for coin, cur, ts, price in points for hour in range(11 - runs, 11)])
    sinks.replace_partitions(rows, wh.path("legacy_history"), "run_date")
    W.load_price_changes(spark, wh, rows)
    for name, schema in (("dim_names", W.DIM_NAMES), ("quarantine", W.QUARANTINE)):
        spark.createDataFrame([], schema).write.parquet(wh.path(name))
    return wh, rows


def test_a_day_loaded_again_loses_what_it_no_longer_has(spark):
    wh, rows = _started(spark, 20)
    day = "2023-02-10"
    first = _responses(spark, day, 11, {"ABC": True}, {"ABC": 7}, 1)
    assert W.load_days(spark, wh, *first).count() == 1
    later = _responses(spark, day, 15, {"ABC": False}, {"ABC": 8}, 2)
    assert W.load_days(spark, wh, *[a.unionByName(b) for a, b in zip(first, later)]).count() == 0
    for name, schema in (("dim_top", W.DIM_TOP), ("quotes_history", W.schemas.HISTORY), ("quotes_daily", W.schemas.HISTORY)):
        assert W.read(spark, wh.path(name), schema).count() == 0, name
    changes = W.read(spark, wh.path("price_changes"), W.CHANGES, W.CHANGE_ORDER)
    full = build_price_changes(rows).select(*W.CHANGE_ORDER)
    assert_same_rows(changes.collect(), changes.columns, full.collect(), full.columns, label="emptied day")


def test_a_load_reads_the_tails_and_not_the_old_history(spark):
    wh, rows = _started(spark, 50, runs=10)
    W.load_days(spark, wh, *_responses(spark, "2023-03-03", 11, {"ABC": True}, {"ABC": 7}, 1))
    # The tails hold what later loads need of the months before, so those may even be empty.
    old = [r.run_date for r in rows.select("run_date").distinct().collect() if r.run_date < dt.date(2023, 3, 1)]
    sinks.replace_partitions(rows.limit(0), wh.path("legacy_history"), "run_date", dates=old)
    got = W.load_days(spark, wh, *_responses(spark, "2023-03-04", 11, {"ABC": True}, {"ABC": 9}, 2)).first()
    prices = [r.Price for r in rows.orderBy("Timestamp").collect()] + [7.0, 9.0]
    assert got.Price_Change_24Hours == 2.0
    assert got.PriceChange_1Year == 9.0 - prices[-366]


def test_late_rows_keep_stored_ones_and_load_twice_alike(spark):
    wh, rows = _started(spark, 40, runs=10)
    late = _responses(spark, "2023-01-20", 11, {"ABC": True, "NEW": True, "OFF": False}, {"ABC": 900, "OFF": 1}, 1)
    for _ in range(2):
        catalog = W.load_older_days(spark, wh, *late).orderBy("SerialNumber").collect()
        assert [(r.SerialNumber, r.Symbol, r["rank"], r.Price) for r in catalog] == [(1, "ABC", 1, 900.0), (2, "NEW", 2, None), (3, "OFF", None, None)]
        both = rows.unionByName(_rows(spark, [("ABC", "USD", "2023-01-20 11:00:00", 900.0)]).withColumn("Market_Cap", F.lit(9000.0)))
        full = build_price_changes(both).select(*W.CHANGE_ORDER)
        changes = W.read(spark, wh.path("price_changes"), W.CHANGES, W.CHANGE_ORDER)
        assert_same_rows(changes.collect(), changes.columns, full.collect(), full.columns, label="late rows")
    assert W.load_days(spark, wh, *_responses(spark, "2023-03-01", 11, {"ABC": True}, {"ABC": 1}, 9)).count() == 1


def test_sequence_files_are_sorted_by_name(spark):
    schema = "a int, b string"
    rows = [(i % 97 if i % 5 else None, chr(65 + i % 60)) for i in range(3000)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rows"
    sinks.write_sequence(spark.createDataFrame(rows, schema).repartition(5), path, ["a", "b"])
    got = sinks.read_sequence(spark, path, spark.createDataFrame([], schema).schema).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(expected, 1)]
    files = sorted(name for name in os.listdir(path) if name.endswith(".parquet"))
    assert [tuple(r.values()) for name in files for r in pq.read_table(f"{path}/{name}").to_pylist()] == expected


def test_write_check_counts_rows_of_differing_dates_only(spark):
    schema = "v int, w int, day date"
    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    expected = spark.createDataFrame([(1, None, one), (1, None, one), (2, 2, two), (3, 3, three)], schema)
    stored = spark.createDataFrame([(None, 1, one), (1, None, one), (2, 2, two)], schema)
    got = sinks.missing_and_extra(expected, stored, "day").collect()
    assert {tuple(r) for r in got} == {(one, 1, 1), (two, 0, 0), (three, 1, 0)}


def test_new_tables_are_written_once(spark, monkeypatch):
    monkeypatch.setattr(sinks, "materialize", lambda *_: 1 / 0)
    wh = W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = _rows(spark, _series("ABC", 0, 9, 100.0))
    assert W.load_price_changes(spark, wh, rows).count() == 9
    legacy = rows.select(*[F.col(name).alias(landed) for landed, name in W.schemas.HISTORY_NAMES.items()])
    assert W.load_legacy_history(spark, wh, legacy).count() == 9
