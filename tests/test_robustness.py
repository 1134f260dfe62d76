"""Odd payloads, emptied dates, long series and large dates.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coinsight.operators import catalog as C
from coinsight.operators import quotes as Q
from coinsight.operators import series as S
from coinsight.plans import warehouse as W
from coinsight.sources import responses as R
from coinsight.sources import sinks
from tests.test_small_cases import CATALOG_BODY, RUN, responses

HISTORY = "Crypto string, Currency string, Price double, Market_Cap double, Timestamp string, Day string, Month string, Year bigint"
NOT_ONE_DOCUMENT = ['[1] }', '{"Data":{}} }', '{"Data":{}}{"Data":{}}', "{'Data':{}}", '{"Data":{"A":"x\ty"}}', '{}],[{}', '{"Data":{}},"x":{}', "", " ", "{"]


def test_only_single_valid_documents_are_accepted(spark):
    bodies = [*NOT_ONE_DOCUMENT, '{"Data":{}}', ' {"Data":{"A":{}}}\n', "[1]", "5", '{"Data":5}']
    df = responses(spark, [(i, RUN, i, 200, body) for i, body in enumerate(bodies)])
    got = {r.response_id: r.reason for r in R.classify(df, "Data").collect()}
    assert [got[i] for i in range(len(bodies))] == ["malformed"] * len(NOT_ONE_DOCUMENT) + [None, None] + ["missing_root"] * 3


def test_number_words_in_texts_are_not_numbers(spark):
    body = '{"Data":{"A":{"Symbol":"A","FullName":"A","IsTrading":true,"TotalCoinsMined":"NaN"},"B":{"Symbol":"B","FullName":"B","IsTrading":true,"TotalCoinsMined":"Infinity"},"C":{"Symbol":"C","FullName":"C","IsTrading":true,"TotalCoinsMined":5}}}'
    top = C.build_dim_top(responses(spark, [(1, RUN, 0, 200, body)])).orderBy("rank").collect()
    assert top[0].Symbol == "C"


def test_ewma_of_a_long_series_follows_the_recursion(spark):
    n = 20_001
    start = dt.datetime(2000, 1, 1)
    prices = [100 + 10 * math.sin(i * 0.7) + (i % 13) for i in range(n)]
    rows = [("AAA", "USD", p, None, str(start + dt.timedelta(hours=i)), "1", "Jan", 2000) for i, p in enumerate(prices)]
    got = [r.ewma_vol for r in S.ewma_volatility(spark.createDataFrame(rows, HISTORY)).orderBy("Timestamp").collect()]
    v, expected = None, []
    for before, after in zip(prices, prices[1:]):
        r2 = math.log(after / before) ** 2
        v = r2 if v is None else 0.94 * v + 0.06 * r2
        expected.append(math.sqrt(v))
    assert got == pytest.approx(expected, rel=1e-9)


def _stream_folder(df_by_name):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in df_by_name.items():
        df.coalesce(1).write.parquet(os.path.join(root, name))
    return root


def test_a_large_date_is_written_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("x"), F.lit("2025-01-05").cast("date").alias("run_date"))
        sinks.replace_partitions(rows, path, "run_date")
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{path}/run_date=2025-01-05/*.parquet")) > 1
    assert spark.read.parquet(path).count() == 200_000


def test_a_second_load_keeps_earlier_rejects(spark):
    wh = W.Warehouse(os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse"))
    for i in (0, 1):
        W.quarantine(spark, wh, responses(spark, [(i, RUN + dt.timedelta(days=i), 0, 500, "")]), "quotes")
    stored = W.read(spark, wh.path("quarantine"), W.QUARANTINE)
    assert sorted(r.response_id for r in stored.collect()) == [0, 1]


def test_only_batches_without_an_accepted_response_are_fetched_again(spark):
    later = RUN + dt.timedelta(hours=1)
    catalog = responses(spark, [(1, RUN, 0, 500, ""), (2, RUN, 0, 200, "{", later), (3, RUN, 1, 500, "", later), (4, RUN, 1, 200, CATALOG_BODY)])
    got = Q.refetch_list(catalog, responses(spark, [(5, RUN, 7, 200, "{}")])).orderBy("endpoint").collect()
    assert [tuple(r) for r in got] == [("catalog", RUN, 0, 2, "malformed", later), ("quotes", RUN, 7, 1, "missing_root", RUN + dt.timedelta(minutes=1))]
