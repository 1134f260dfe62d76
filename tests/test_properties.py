"""Properties: backfills equal daily builds, results ignore partitioning, writes are idempotent."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from coinsight.operators import catalog as C
from coinsight.operators import series as S
from coinsight.plans import warehouse as W
from coinsight.sources import sinks, tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_multi_day_top_list_equals_day_by_day_builds(spark):
    catalog = tables.catalog_responses(spark, data_dir("sf0.001"))
    whole = C.build_dim_top(catalog)
    days = [r[0] for r in catalog.select(F.to_date("run_ts")).distinct().orderBy(1).collect()][-6:]
    for day in days:
        one = C.build_dim_top(catalog.where(F.to_date("run_ts") == F.lit(day)))
        part = whole.where(F.col("run_date") == F.lit(day))
        assert_same_rows(one.collect(), one.columns, part.collect(), part.columns, label=str(day))


def test_results_do_not_depend_on_input_partitioning(spark):
    history = tables.history(spark, data_dir("odd"))
    a = S.rolling_volatility(history.repartition(1))
    b = S.rolling_volatility(history.repartition(13, "Timestamp"))
    assert_same_rows(a.collect(), a.columns, b.collect(), b.columns, label="partitioning")


def test_change_table_overwrite_is_idempotent_and_append_grows(spark):
    history = tables.history(spark, data_dir("sf0.001"))
    n = history.count()
    wh = W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = W.CHANGES
    for _ in range(2):
        W.load_price_changes(spark, wh, history)
    assert sinks.read_partitioned(spark, wh.path("price_changes"), schema).count() == n
    other = W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for _ in range(2):
        W.load_price_changes(spark, other, history, mode="append")
    assert sinks.read_partitioned(spark, other.path("price_changes"), schema).count() == 2 * n


def test_rebuilding_a_date_replaces_it(spark):
    catalog = tables.catalog_responses(spark, data_dir("sf0.001"))
    wh = W.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = W.load_dim_top(spark, wh, catalog).count()
    last_day = catalog.agg(F.max(F.to_date("run_ts"))).first()[0]
    W.load_dim_top(spark, wh, catalog.where(F.to_date("run_ts") == F.lit(last_day)))
    stored = sinks.read_partitioned(spark, wh.path("dim_top"), W.DIM_TOP)
    assert stored.count() == first
    day = sinks.read_snapshot(spark, wh.path("dim_top"), W.DIM_TOP, last_day)
    assert day.count() == stored.where(F.col("run_date") == F.lit(last_day)).count() > 0
