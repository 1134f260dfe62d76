"""Small hand-made cases for the catalog, quote and history transforms.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from coinsight import schemas
from coinsight.operators import catalog as C
from coinsight.operators import quotes as Q
from coinsight.operators import series as S
from coinsight.sources import responses as R

RUN = dt.datetime(2025, 1, 5, 11, 0, 0)

CATALOG_BODY = (
    '{"Response":"Success","Data":{'
    '"ZED":{"Symbol":"ZED","CoinName":"Zed","FullName":"Zed (ZED)","IsTrading":true,"TotalCoinsMined":21000000},'
    '"ALP":{"Symbol":"ALP","CoinName":"Alpha","FullName":"Alpha (ALP)","IsTrading":true,"TotalCoinsMined":1000000000000000000000000},'
    '"OFF":{"Symbol":"OFF","CoinName":"Off","FullName":"Off (OFF)","IsTrading":false,"TotalCoinsMined":9e30},'
    '"NIL":{"Symbol":"NIL","CoinName":"Nil","FullName":"Nil (NIL)","IsTrading":true},'
    '"ZRO":{"Symbol":"ZRO","CoinName":"Zero","FullName":"Zero (ZRO)","IsTrading":true,"TotalCoinsMined":0},'
    '"HLF":{"Symbol":"HLF","CoinName":"Half","FullName":"Half (HLF)","IsTrading":true,"TotalCoinsMined":12345665},'
    '"TWN":{"Symbol":"TWN","CoinName":"Twin","FullName":"Twin (TWN)","IsTrading":true,"TotalCoinsMined":21000000}}}'
)

QUOTE_BODY = json.dumps(
    {
        "RAW": {
            "ZED": {"USD": {"PRICE": 100, "MKTCAP": 2100000000}, "EUR": {"PRICE": 92.5, "MKTCAP": 1942500000}},
            "ALP": {"USD": {"PRICE": 1e-9, "MKTCAP": 0}},
            "HLF": {"USD": {"PRICE": 3}},
            "NEW": {"USD": {"PRICE": 2, "MKTCAP": 0}},
        }
    }
)


def responses(spark, rows):
    """rows: (response_id, run_ts, batch_id, status_code, body[, landed_at])."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5] if len(r) > 5 else r[1] + dt.timedelta(minutes=1)) for r in rows]
    return spark.createDataFrame(full, schemas.RESPONSES)


@pytest.fixture(scope="module")
def catalog(spark):
    return responses(spark, [(1, RUN, 0, 200, CATALOG_BODY)])


def test_entries_keep_document_order(catalog):
    rows = C.build_dim_names(catalog).orderBy("SerialNumber").collect()
    assert [(r.Symbol, r.SerialNumber) for r in rows] == [
        ("ZED", 1), ("ALP", 2), ("OFF", 3), ("NIL", 4), ("ZRO", 5), ("HLF", 6), ("TWN", 7)
    ]
    first = rows[0]
    assert (first.Month, first.Year, first.Month_Name, first.Date) == (1, 2025, "January", dt.date(2025, 1, 5))
    assert first.Full_Name == "Zed"


def test_serial_numbers_continue_across_pages(spark):
    page0 = '{"Data":{"B":{"CoinName":"b"},"A":{"CoinName":"a"}}}'
    page1 = '{"Data":{"C":{"CoinName":"c"}}}'
    df = responses(spark, [(1, RUN, 1, 200, page1), (2, RUN, 0, 200, page0)])
    rows = C.build_dim_names(df).orderBy("SerialNumber").collect()
    assert [(r.Symbol, r.SerialNumber) for r in rows] == [("B", 1), ("A", 2), ("C", 3)]


def test_top_by_supply_ties_and_missing_last(catalog):
    rows = C.build_dim_top(catalog).orderBy("rank").collect()
    assert [r.Symbol for r in rows] == ["ALP", "ZED", "TWN", "HLF", "ZRO", "NIL"]
    assert [r.ScientificNotation_TotalCoinsMined for r in rows] == [
        "1.000000e+24", "2.100000e+07", "2.100000e+07", "1.234566e+07", "0.000000e+00", None
    ]
    two = C.build_dim_top(catalog, k=2).orderBy("rank").collect()
    assert [r.Symbol for r in two] == ["ALP", "ZED"]


def test_daily_fact_ranks_smallest_cap_first(spark, catalog):
    quotes = responses(spark, [(10, RUN + dt.timedelta(minutes=2), 0, 200, QUOTE_BODY)])
    top = C.build_dim_top(catalog)
    rows = Q.as_history(Q.quote_entries(quotes))
    fact = Q.build_daily_fact(Q.latest_run_rows(rows), top, now=dt.datetime(2025, 1, 5, 12, 0)).orderBy("SNo").collect()
    assert [(r.SNo, r.Crypto, r.Crypto_Name, r.Currency, r.Market_Cap, r.TotalCoinsMined) for r in fact] == [
        (1, "HLF", "Half (HLF)", "USD", None, "1.234566e+07"),
        (2, "ALP", "Alpha (ALP)", "USD", 0.0, "1.000000e+24"),
        (3, "NEW", None, "USD", 0.0, None),
        (4, "ZED", "Zed (ZED)", "EUR", 1942500000.0, "2.100000e+07"),
        (5, "ZED", "Zed (ZED)", "USD", 2100000000.0, "2.100000e+07"),
    ]
    restricted = Q.build_quote_history(quotes, top).collect()
    assert sorted((r.Crypto, r.Currency) for r in restricted) == [("ALP", "USD"), ("HLF", "USD"), ("ZED", "USD")]
    labels = restricted[0]
    assert (labels.Day, labels.Month, labels.Year, labels.Timestamp) == ("5", "Jan", 2025, "2025-01-05 11:02:00")


def test_reject_reasons(spark):
    bodies = [
        (1, 429, "rate limited"),
        (2, 200, "<html>"),
        (3, 200, '{"Response": "Error"}'),
        (4, 200, '{"Data": {"A": {}, "A": {}}}'),
        (5, 200, '{"Data": {}}'),
        (6, 200, '{"Data": {"A": {"TotalCoinsMined": "12", "IsTrading": true}}}'),
        (7, 200, '{"Data": {"A": {}}'),
        (8, 200, '{"Data": [1, 2]}'),
        (9, 200, '{"Data": {"A": {}}} trailing'),
    ]
    df = responses(spark, [(i, RUN, i, status, body) for i, status, body in bodies])
    got = {r.response_id: r.reason for r in R.classify(df, R.CATALOG_ROOT).collect()}
    assert got == {
        1: "status", 2: "malformed", 3: "missing_root", 4: "duplicate_key", 5: None, 6: None,
        7: "malformed", 8: "missing_root", 9: "malformed",
    }
    entries = C.entries(df).collect()
    assert [(e.data_key, e.supply, e.IsTrading) for e in entries] == [("A", None, True)]


def test_retries_pick_latest_landed_accepted(spark):
    late = RUN + dt.timedelta(hours=5)
    df = responses(
        spark,
        [
            (1, RUN, 0, 200, '{"Data":{"OLD":{}}}', RUN + dt.timedelta(minutes=1)),
            (2, RUN, 0, 200, '{"Data":{"NEW":{}}}', late),
            (3, RUN, 0, 500, "", late + dt.timedelta(hours=1)),
        ],
    )
    assert [e.data_key for e in C.entries(df).collect()] == ["NEW"]


def _history(spark, points):
    rows = [
        ("ABC", "USD", price, None, ts, str(int(ts[8:10])), "Jan", 2025)
        for ts, price in points
    ]
    return spark.createDataFrame(rows, "Crypto string, Currency string, Price double, Market_Cap double, "
                                       "Timestamp string, Day string, Month string, Year bigint")


GAPS = [
    ("2025-01-13 11:00:00", 100.0),
    ("2025-01-15 11:00:00", 110.0),
    ("2025-01-16 11:00:00", 105.0),
    ("2025-01-20 11:00:00", 120.0),
    ("2025-01-21 11:00:00", 90.0),
]


def test_row_lags_and_calendar_lags_differ_on_gaps(spark):
    h = _history(spark, GAPS + [("2025-01-06 11:00:00", 100.0)])
    rows = {r.Timestamp: r for r in S.build_price_changes(h).collect()}
    assert [rows[t].Price_Change_24Hours for t, _ in GAPS] == [0.0, 10.0, -5.0, 15.0, -30.0]
    assert rows["2025-01-21 11:00:00"].PriceChange_7Days is None
    cal = {r.Timestamp: r for r in S.calendar_changes(h).collect()}
    assert [cal[t].Price_Change_24Hours for t, _ in GAPS] == [None, None, -5.0, None, -30.0]
    assert cal["2025-01-20 11:00:00"].PriceChange_7Days == 20.0
    assert cal["2025-01-13 11:00:00"].PriceChange_7Days == 0.0


def test_same_day_rerun_is_one_more_row(spark):
    h = _history(spark, GAPS + [("2025-01-21 15:00:00", 95.0)])
    rows = {r.Timestamp: r for r in S.build_price_changes(h).collect()}
    assert rows["2025-01-21 15:00:00"].Price_Change_24Hours == 5.0
    snap = Q.latest_run_rows(h.withColumn("run_date", h.Timestamp.substr(1, 10))).collect()
    assert {r.Timestamp for r in snap if r.Timestamp.startswith("2025-01-21")} == {"2025-01-21 15:00:00"}


def test_period_labels(spark):
    from coinsight.functions.formats import period_labels
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(RUN,)], "ts timestamp_ntz")
    row = df.select(*[c.alias(n) for n, c in period_labels(F.col("ts")).items()]).first()
    assert (row.run_date, row.run_month, row.month_label, row.day_label) == (
        dt.date(2025, 1, 5), dt.date(2025, 1, 1), "January2025", "2025/Jan/5"
    )


def test_entries_that_are_not_objects_keep_the_rest_of_the_page(spark):
    # Made-up pages with a number, null, a string and an array where an entry object belongs.
    catalog = responses(
        spark,
        [(1, RUN, 0, 200, '{"Data":{"A":5,"B":{"Symbol":"B","IsTrading":true},"C":null,"D":"x","E":[1],"F":{"Symbol":"F"}}}')],
    )
    rows = C.entries(catalog).orderBy("pos").collect()
    assert [(r.pos, r.data_key, r.Symbol) for r in rows] == [
        (0, "A", None), (1, "B", "B"), (2, "C", None), (3, "D", None), (4, "E", None), (5, "F", "F")
    ]
    names = C.build_dim_names(catalog).orderBy("SerialNumber").collect()
    assert [(r.SerialNumber, r.Symbol) for r in names] == [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
    quotes = responses(
        spark,
        [(2, RUN, 0, 200, '{"RAW":{"A":null,"B":{"USD":{"PRICE":2}},"C":{"USD":null,"EUR":{"PRICE":3}},"D":7}}')],
    )
    got = sorted((r.Crypto, r.Currency, r.PRICE) for r in Q.quote_entries(quotes).collect())
    assert got == [("B", "USD", 2.0), ("C", "EUR", 3.0), ("C", "USD", None)]


def test_top_by_another_attribute_descending(catalog):
    rows = C.top_by_attribute(catalog, attribute="CoinName", k=3, ascending=False).orderBy("rank").collect()
    assert [(r.rank, r.Symbol, r.attribute_value) for r in rows] == [(1, "ZRO", "Zero"), (2, "ZED", "Zed"), (3, "TWN", "Twin")]
    with pytest.raises(ValueError):
        C.top_by_attribute(catalog, attribute="Description")


def test_catalog_as_of_a_time_between_runs(spark):
    later = RUN + dt.timedelta(days=1)
    df = responses(
        spark,
        [
            (1, RUN, 0, 200, '{"Data":{"A":{"CoinName":"a1","TotalCoinsMined":1},"B":{"CoinName":"b1"}}}'),
            (2, later, 0, 200, '{"Data":{"A":{"CoinName":"a2","TotalCoinsMined":"2"}}}'),
        ],
    )
    before = {r.Symbol: (r.run_ts, r.CoinName, r.supply) for r in C.catalog_as_of(df, RUN + dt.timedelta(hours=1)).collect()}
    assert before == {"A": (RUN, "a1", 1.0), "B": (RUN, "b1", None)}
    latest = {r.Symbol: (r.run_ts, r.CoinName, r.supply) for r in C.catalog_as_of(df).collect()}
    assert latest == {"A": (later, "a2", None), "B": (RUN, "b1", None)}


def test_status_changes_and_validity_intervals(spark):
    days = [RUN + dt.timedelta(days=i) for i in range(4)]
    df = responses(
        spark,
        [
            (1, days[0], 0, 200, '{"Data":{"A":{"CoinName":"a","IsTrading":true}}}'),
            (2, days[1], 0, 200, '{"Data":{"B":{"CoinName":"b"}}}'),
            (3, days[2], 0, 200, '{"Data":{"A":{"CoinName":"a","IsTrading":true},"B":{"CoinName":"b"}}}'),
            (4, days[3], 0, 200, '{"Data":{"A":{"CoinName":"a"},"B":{"CoinName":"b","IsTrading":false}}}'),
        ],
    )
    changes = sorted((r.Symbol, r.prev_run_ts, r.run_ts, r.previous, r.current) for r in C.trading_status_changes(df).collect())
    assert changes == [("A", days[2], days[3], "true", "unknown"), ("B", days[2], days[3], "unknown", "false")]
    scd = sorted((r.Symbol, r.valid_from, r.valid_to, r.is_current) for r in C.coin_dimension_history(df).collect())
    assert scd == [
        ("A", days[0], days[3], False), ("A", days[3], None, True),
        ("B", days[1], days[3], False), ("B", days[3], None, True),
    ]


def test_series_gaps_by_hand(spark):
    from coinsight.operators import history as H

    runs = [f"2025-01-0{i} 11:00:00" for i in range(1, 6)]
    rows = [("Y", "USD", 1.0, None, ts) for ts in runs] + [("X", "USD", 1.0, None, runs[i]) for i in (0, 3, 4)]
    rows.append(("X", "USD", 1.0, None, runs[3]))
    h = spark.createDataFrame(
        [(c, cur, p, m, ts, "1", "Jan", 2025) for c, cur, p, m, ts in rows],
        "Crypto string, Currency string, Price double, Market_Cap double, Timestamp string, Day string, Month string, Year bigint",
    )
    got = {r.Crypto: (r.first_ts, r.last_ts, r.present, r.missed, r.longest_gap) for r in H.series_gaps(h).collect()}
    assert got == {"X": (runs[0], runs[4], 3, 2, 2), "Y": (runs[0], runs[4], 5, 0, 0)}


def test_max_drawdown_ties_pick_the_earliest_peak_and_trough(spark):
    ts = [f"2025-01-0{i} 11:00:00" for i in range(1, 7)]
    rows = [("X", p, t) for p, t in zip([10.0, 12.0, 12.0, 6.0, 6.0, 15.0], ts)] + [("Y", p, t) for p, t in zip([1.0, 2.0, 3.0], ts)]
    h = spark.createDataFrame(
        [(c, "USD", p, None, t, "1", "Jan", 2025) for c, p, t in rows],
        "Crypto string, Currency string, Price double, Market_Cap double, Timestamp string, Day string, Month string, Year bigint",
    )
    got = {r.Crypto: (r.max_drawdown, r.peak_ts, r.trough_ts) for r in S.max_drawdown(h).collect()}
    assert got == {"X": (0.5, ts[1], ts[3]), "Y": (0.0, None, None)}


def test_stale_prices_by_hand(spark):
    ts = [f"2025-01-{i:02d} 11:00:00" for i in range(1, 13)]
    prices = [1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0, 4.0, 4.0, 4.0, 5.0]
    h = spark.createDataFrame(
        [("X", "USD", p, None, t, "1", "Jan", 2025) for p, t in zip(prices, ts)],
        "Crypto string, Currency string, Price double, Market_Cap double, Timestamp string, Day string, Month string, Year bigint",
    )
    got = [(r.start_ts, r.end_ts, r.Price, r.length) for r in S.stale_prices(h).collect()]
    assert got == [(ts[1], ts[5], 2.0, 5)]


def _usd_history(spark, rows):
    return spark.createDataFrame(
        [(c, cur, p, None, t, "1", "Jan", 2025) for c, cur, p, t in rows],
        "Crypto string, Currency string, Price double, Market_Cap double, Timestamp string, Day string, Month string, Year bigint",
    )


def test_rerun_with_zero_first_price_has_no_relative_difference(spark):
    from coinsight.operators import history as H

    h = _usd_history(spark, [
        ("X", "USD", 0.0, "2025-01-05 11:00:00"), ("X", "USD", 2.0, "2025-01-05 15:00:00"),
        ("Y", "USD", 4.0, "2025-01-05 11:00:00"), ("Y", "USD", 5.0, "2025-01-05 13:00:00"), ("Y", "USD", 6.0, "2025-01-05 15:00:00"),
        ("Z", "USD", None, "2025-01-05 11:00:00"), ("Z", "USD", 1.0, "2025-01-05 15:00:00"),
    ])
    got = {r.Crypto: (r.first_price, r.last_price, r.rel_diff) for r in H.rerun_conflicts(h).collect()}
    assert got == {"X": (0.0, 2.0, None), "Y": (4.0, 6.0, 0.5)}
