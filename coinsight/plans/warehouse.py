"""Warehouse jobs: build and store the star schema for any number of dates.

Each ``load_*`` job computes one table from its inputs, writes it under a
warehouse root, and returns the table as read back from storage, so later jobs
start from stored data (short lineage, and a lost executor recomputes from files,
not from raw JSON).

Table layout under the root:

============== ======================= =========================================
table          partitioned by          write
============== ======================= =========================================
quarantine     endpoint, run_date      replace the days present
dim_names      run_month               replace the months present
dim_top        run_date                replace the days present
legacy_history run_date                replace the days present
quotes_history run_date                replace the days present
late_history   run_date                replace the days present
quotes_daily   run_date                replace the days present
daily_fact     (none)                  replace the table with the latest day
fact_history   run_date                replace the days present
price_changes  Date_column             replace the table (or dates from a day on)
series_tails   (none)                  replace the table
altered_series (none)                  replace the table
change_log     loaded                  add the loads since the last one recorded
============== ======================= =========================================

A load replaces all dates it has responses for, also those that come out empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsight import schemas
from coinsight.functions.formats import text_to_date
from coinsight.operators import catalog as C
from coinsight.operators import quotes as Q
from coinsight.operators.series import build_price_changes
from coinsight.plans import change_table
from coinsight.plans.layout import CHANGE_ORDER, CHANGES, DAILY_FACT, DIM_NAMES, DIM_TOP, QUARANTINE, Warehouse, read
from coinsight.sources import responses as R
from coinsight.sources import sinks
from coinsight.sources import tables

def validated(responses: DataFrame, endpoint: str) -> DataFrame:
    """Judge and extract every response once and materialise the result.

    Quarantine, page choice and entry parsing then all read this table, so each
    body is parsed by one pass instead of one pass per step.
    """
    root = R.CATALOG_ROOT if endpoint == "catalog" else R.QUOTE_ROOT
    if "root_json" in responses.columns:
        return responses
    return sinks.materialize(R.validate(responses, root), f"validated_{endpoint}")


def quarantine(spark: SparkSession, wh: Warehouse, responses: DataFrame, endpoint: str) -> DataFrame:
    """Store the rejected responses of one endpoint; return the stored rejects."""
    root = R.CATALOG_ROOT if endpoint == "catalog" else R.QUOTE_ROOT
    rejects = R.rejected(responses, root, endpoint).select(*QUARANTINE.fieldNames())
    sinks.replace_partitions(rejects.withColumn("run_date", F.to_date("run_ts")), wh.path("quarantine"), "endpoint", "run_date")
    return rejects


def quarantine_both(spark: SparkSession, wh: Warehouse, catalog: DataFrame, quotes: DataFrame, prefix: str = "") -> DataFrame:
    """Store the rejects of both endpoints, named with a prefix, in one write; return them."""
    rejects = R.rejected(catalog, R.CATALOG_ROOT, f"{prefix}catalog").unionByName(R.rejected(quotes, R.QUOTE_ROOT, f"{prefix}quotes"))
    rejects = rejects.select(*QUARANTINE.fieldNames())
    sinks.replace_partitions(rejects.withColumn("run_date", F.to_date("run_ts")), wh.path("quarantine"), "endpoint", "run_date")
    return rejects


def load_dim_names(spark: SparkSession, wh: Warehouse, catalog: DataFrame, quarantined: bool = False) -> DataFrame:
    catalog = validated(catalog, "catalog")
    if not quarantined:
        quarantine(spark, wh, catalog, "catalog")
    dim = C.build_dim_names(catalog).select(*DIM_NAMES.fieldNames())
    return sinks.store_partitions(dim, wh.path("dim_names"), "run_month")


def loaded_dates(*responses: DataFrame) -> list:
    """The run dates of some responses, of all endpoints together."""
    days = [r.select(F.to_date("run_ts").alias("day")).distinct() for r in responses]
    return sorted({row.day for part in days for row in part.collect() if row.day is not None})


def load_dim_top(
    spark: SparkSession, wh: Warehouse, catalog: DataFrame, k: int = 50, quarantined: bool = False, dates: list | None = None
) -> DataFrame:
    """Each day's top coins, replacing the days present and ``dates``."""
    catalog = validated(catalog, "catalog")
    if not quarantined:
        quarantine(spark, wh, catalog, "catalog")
    top = C.build_dim_top(catalog, k).select(*DIM_TOP.fieldNames())
    return sinks.store_partitions(top, wh.path("dim_top"), "run_date", dates=dates)


def load_quote_history(
    spark: SparkSession, wh: Warehouse, quotes: DataFrame, top: DataFrame, quarantined: bool = False, dates: list | None = None
) -> DataFrame:
    """Flatten quote batches for each day's top coins and replace those days and ``dates``."""
    quotes = validated(quotes, "quotes")
    if not quarantined:
        quarantine(spark, wh, quotes, "quotes")
    rows = Q.build_quote_history(quotes, top)
    return sinks.store_partitions(rows, wh.path("quotes_history"), "run_date", dates=dates)


def load_legacy_history(spark: SparkSession, wh: Warehouse, legacy: DataFrame) -> DataFrame:
    """Store the appended legacy history under warehouse names, by run date.

    It is kept apart from the quotes flattened from landed responses, so a
    rebuild of a run date replaces that date's flattened quotes and never the
    history appended by earlier runs.
    """
    rows, path = tables.rename_legacy(legacy).withColumn("run_date", text_to_date(F.col("Timestamp"))), wh.path("legacy_history")
    return sinks.store_partitions(rows, path, "run_date") if sinks.exists(spark, path) else sinks.store_new(rows, path, "run_date")


def load_snapshots(spark: SparkSession, wh: Warehouse, history_rows: DataFrame, dates: list | None = None) -> DataFrame:
    """Each day's latest run only, replacing the days present and ``dates``."""
    snap = Q.latest_run_rows(history_rows)
    return sinks.store_partitions(snap, wh.path("quotes_daily"), "run_date", dates=dates)


def load_daily_fact(spark: SparkSession, wh: Warehouse, snapshots: DataFrame, top: DataFrame, now=None) -> DataFrame:
    """Rank every day's snapshot; store the latest day's rows as the daily table.

    The full multi-day result is materialised once (one processing time for all
    of it); the stored table is replaced with its latest run date.
    """
    fact = sinks.materialize(Q.build_daily_fact(snapshots, top, now=now).select(*DAILY_FACT.fieldNames()), "daily_fact")
    latest = fact.agg(F.max("run_date")).scalar()
    sinks.overwrite_table(fact.where(F.col("run_date") == latest), wh.path("daily_fact"))
    return fact


def load_fact_history(spark: SparkSession, wh: Warehouse, snapshots: DataFrame, top: DataFrame, now) -> DataFrame:
    """Rank the given days' snapshots, replace these days and keep all others; return the stored table."""
    fact = Q.build_daily_fact(snapshots, top, now=now).select(*DAILY_FACT.fieldNames())
    sinks.replace_partitions(fact, wh.path("fact_history"), "run_date")
    return read(spark, wh.path("fact_history"), DAILY_FACT)


def load_price_changes(spark: SparkSession, wh: Warehouse, history_rows: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Recompute the change table over the whole history and store it.

    ``mode="overwrite"`` replaces the table.  ``mode="append"`` adds the full
    recomputation to what is stored, keeping every past run's version: n daily
    runs over a history growing by k rows leave k*n*(n+1)/2 rows, so it suits
    only readers that pick one run's version themselves.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    changes = build_price_changes(history_rows)
    if mode == "append":
        changes = sinks.materialize(changes, "price_changes")
        sinks.append_partitions(changes, wh.path("price_changes"), "Date_column")
    else:
        changes = sinks.store_new(changes, wh.path("price_changes"), "Date_column")
        change_table.forget_tails(spark, wh)
    return changes.select(*CHANGE_ORDER)


def load_days(spark: SparkSession, wh: Warehouse, catalog: DataFrame, quotes: DataFrame, now=None) -> DataFrame:
    """Load the responses of some days into an existing warehouse.

    ``catalog`` and ``quotes`` hold all responses of these days.  Only the days' own
    partitions are written, apart from price changes, which are brought up to date from
    the earliest of the days on, and the daily table, which gets the latest stored day.
    Returns the days' ranked coins with their price changes.
    """
    catalog, quotes = validated(catalog, "catalog"), validated(quotes, "quotes")
    quarantine_both(spark, wh, catalog, quotes)
    # A month's names come from its latest run, which may be stored already.
    stored = read(spark, wh.path("dim_names"), DIM_NAMES).groupBy("run_month").agg(F.max("Timestamp").alias("_stored"))
    names = C.build_dim_names(catalog).join(stored, "run_month", "left").where("_stored is null or Timestamp >= _stored")
    sinks.store_partitions(names.select(*DIM_NAMES.fieldNames()), wh.path("dim_names"), "run_month")
    dates = loaded_dates(catalog, quotes)
    top = load_dim_top(spark, wh, catalog, quarantined=True, dates=dates)
    rows = load_quote_history(spark, wh, quotes, top, quarantined=True, dates=dates)
    snapshots = load_snapshots(spark, wh, rows, dates=dates)
    latest = read(spark, wh.path("quotes_daily"), schemas.HISTORY).agg(F.max("run_date")).first()[0]
    day = F.col("run_date") == F.lit(latest)
    load_daily_fact(spark, wh, read(spark, wh.path("quotes_daily"), schemas.HISTORY).where(day), read(spark, wh.path("dim_top"), DIM_TOP).where(day), now=now)
    changes = change_table.refresh(spark, wh, dates)
    return Q.ranked_with_changes(snapshots, top, changes.where(F.col("Date_column").isin(dates)))


def load_older_days(spark: SparkSession, wh: Warehouse, catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Load late catalog pages and quote batches for older days, some of which may be stored.

    The days' top lists and quote snapshots are replaced.  Their quotes are added to the
    history as rows of their own, which replace no row that came another way, and price
    changes are brought up to date from the earliest of the days on.  Loading the same
    responses again changes nothing.

    Returns the catalog of each day's latest run in document order with rank and quotes:
    a row for each entry, also one that is not an object, and several for a coin with
    several quotes.
    """
    catalog, quotes = validated(catalog, "catalog"), validated(quotes, "quotes")
    quarantine_both(spark, wh, catalog, quotes, "late_")
    dates = loaded_dates(catalog, quotes)
    entries = sinks.materialize(C.numbered_entries(catalog), "older_entries")
    top = sinks.store_partitions(C.top_from_entries(entries).select(*DIM_TOP.fieldNames()), wh.path("dim_top"), "run_date", dates=dates)
    rows = sinks.store_partitions(Q.build_quote_history(quotes, top), wh.path("late_history"), "run_date", dates=dates)
    snapshots = load_snapshots(spark, wh, rows, dates=dates)
    change_table.refresh(spark, wh, dates)
    return C.ranked_catalog(entries, snapshots)


def stored_day_report(spark: SparkSession, wh: Warehouse, run_date=None) -> DataFrame:
    """A stored day's top coins with the quotes they got; the latest day by default.

    Coins without a quote keep nulls.  Only the day's partitions are read.
    """
    if run_date is None:
        run_date = read(spark, wh.path("dim_top"), DIM_TOP).agg(F.max("run_date")).first()[0]
    day = F.col("run_date") == F.lit(run_date).cast("date")
    top = read(spark, wh.path("dim_top"), DIM_TOP).where(day)
    quotes = read(spark, wh.path("quotes_daily"), schemas.HISTORY).where(day)
    quotes = quotes.select(F.col("Crypto").alias("Symbol"), "Price", "Market_Cap", "Timestamp")
    return top.join(quotes, "Symbol", "left").select("run_date", *DIM_TOP.fieldNames()[:4], "Price", "Market_Cap", "Timestamp")


def build_warehouse(spark: SparkSession, tables_dir: str, root: str, now=None, before=None) -> dict[str, DataFrame]:
    """Build both dimensions, both quote tables, the daily fact and the changes.

    The legacy history and the quotes flattened from landed batches are stored
    apart, each replacing only its own dates; the change table covers both.
    With ``before``, responses of runs from that date on are left for :func:`load_days`.
    """
    wh = Warehouse(root)
    wanted = F.lit(True) if before is None else F.col("run_ts") < F.lit(before).cast("date")
    catalog = validated(tables.catalog_responses(spark, tables_dir).where(wanted), "catalog")
    quotes = validated(tables.quote_responses(spark, tables_dir).where(wanted), "quotes")
    quarantine(spark, wh, catalog, "catalog")
    dim_names = load_dim_names(spark, wh, catalog, quarantined=True)
    top = load_dim_top(spark, wh, catalog, quarantined=True)
    legacy = load_legacy_history(spark, wh, tables.read_legacy_history(spark, tables.table_path(tables_dir, tables.LEGACY)))
    new_rows = load_quote_history(spark, wh, quotes, top)
    history = legacy.unionByName(new_rows)
    snapshots = load_snapshots(spark, wh, new_rows)
    fact = load_daily_fact(spark, wh, snapshots, top, now=now)
    changes = load_price_changes(spark, wh, history)
    return {
        "dim_names": dim_names,
        "dim_top": top,
        "legacy_history": legacy,
        "quotes_history": new_rows,
        "quotes_daily": snapshots,
        "daily_fact": fact,
        "price_changes": changes,
        "quarantine": read(spark, wh.path("quarantine"), QUARANTINE),
    }


def table_summary(built: dict[str, DataFrame]) -> DataFrame:
    """One row per built table with its row count (computed when collected)."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
