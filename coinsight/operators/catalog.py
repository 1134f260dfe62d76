"""Coin-catalog transforms: parse pages, build the two dimensions, analyse the catalog.

The input is always the landed ``catalog_responses`` table.  Pages are validated
and de-duplicated on their metadata first (see :mod:`coinsight.sources.responses`),
then only the chosen pages are parsed.  Entries keep their catalog document order
as ``(batch_id, pos)``; serial numbers come from per-page offsets computed on the
one-row-per-page table, so numbering a month never sorts its entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinsight import schemas
from coinsight.functions.formats import calendar_parts, scientific_notation
from coinsight.sources import responses as R

TRACKED = ["CoinName", "FullName", "IsTrading", "Algorithm", "Categories"]

# Catalog attributes that can order a top list.
ATTRIBUTES = ["Symbol", "CoinName", "Algorithm", "Id", "Categories", "ImageUrl"]


def effective_pages(responses: DataFrame) -> DataFrame:
    """Narrow metadata of the effective accepted page of every (run_ts, batch_id)."""
    return R.effective_meta(responses, R.CATALOG_ROOT)


def entries(responses: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """One row per catalog entry of the given effective pages (default: all of them).

    Columns: run_ts, run_date, batch_id, pos (position within the page's Data),
    data_key (the map key, exactly as written), the declared entry fields, and
    supply (TotalCoinsMined when it is a JSON number, else null).
    """
    if pages is None:
        pages = effective_pages(responses)
    chosen = pages.select("response_id", "run_ts", "run_date", "batch_id", "n_entries")
    parsed = R.with_root(responses, chosen, R.CATALOG_ROOT, schemas.CATALOG_ENTRY)
    return parsed.select(
        "run_ts",
        "run_date",
        "batch_id",
        F.posexplode("root").alias("pos", "data_key", "entry"),
    ).select(
        "run_ts",
        "run_date",
        "batch_id",
        "pos",
        "data_key",
        *[F.col(f"entry.{f.name}").alias(f.name) for f in schemas.CATALOG_ENTRY.fields],
        F.col("entry.TotalCoinsMined").alias("supply"),
    )


def monthly_pages(responses: DataFrame) -> DataFrame:
    """Effective pages of each calendar month's latest run with an accepted page."""
    return R.latest_run_per(effective_pages(responses), F.trunc("run_ts", "month"))


def daily_pages(responses: DataFrame) -> DataFrame:
    """Effective pages of each day's latest run with an accepted page."""
    return R.latest_run_per(effective_pages(responses), F.to_date("run_ts"))


def monthly_entries(responses: DataFrame) -> DataFrame:
    """Entries of each month's catalog run, with ``run_month``."""
    return entries(responses, monthly_pages(responses)).withColumn("run_month", F.trunc("run_ts", "month"))


def monthly_attributes(responses: DataFrame) -> DataFrame:
    """Category and algorithm of every coin in each month's catalog run.

    The last entry of a coin in document order counts; values that are not text are null.
    """
    fields = {"Category": "Categories", "Algorithm": "Algorithm"}
    values = T.StructType([T.StructField(f, T.VariantType()) for f in fields.values()])
    parsed = R.with_root(responses, monthly_pages(responses).select("response_id", "run_ts", "batch_id", "n_entries"), R.CATALOG_ROOT, values)
    entry = parsed.select(F.trunc("run_ts", "month").alias("run_month"), "batch_id", F.posexplode("root").alias("pos", "Crypto", "entry"))
    text = [F.when(F.schema_of_variant(f"entry.{f}") == "STRING", F.try_variant_get(f"entry.{f}", "$", "string")).alias(name) for name, f in fields.items()]
    texts = entry.select("run_month", "Crypto", "batch_id", "pos", *text)
    last = texts.groupBy("run_month", "Crypto").agg(F.max_by(F.struct(*fields), F.struct("batch_id", "pos")).alias("last"))
    return last.select("run_month", "Crypto", "last.*")


def daily_entries(responses: DataFrame) -> DataFrame:
    """Entries of each day's latest catalog run."""
    return entries(responses, daily_pages(responses))


def _with_offsets(pages: DataFrame) -> DataFrame:
    """Pages with ``offset``, the number of entries on earlier pages of their run."""
    earlier = Window.partitionBy("run_ts").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return pages.select(
        "response_id", "run_ts", "run_date", "batch_id", "n_entries", F.coalesce(F.sum("n_entries").over(earlier), F.lit(0)).alias("offset")
    )


def numbered_entries(responses: DataFrame) -> DataFrame:
    """Entries of each day's latest catalog run, numbered from 1 in document order.

    An entry that is not an object keeps its place and has no fields.
    """
    pages = _with_offsets(daily_pages(responses))
    offsets = pages.select("run_date", "batch_id", "offset")
    serial = (F.col("offset") + F.col("pos") + 1).cast("bigint")
    return entries(responses, pages).join(offsets, ["run_date", "batch_id"]).withColumn("SerialNumber", serial).drop("offset")


def ranked_catalog(day_entries: DataFrame, snapshots: DataFrame, k: int = 50) -> DataFrame:
    """Numbered entries with their place in the day's top list, and the quotes that ranked coins got."""
    top = top_by(day_entries, [F.col("supply").desc_nulls_last()], k).select("run_date", "SerialNumber", "rank", F.col("Symbol").alias("Crypto"))
    quoted = top.join(snapshots.select("run_date", "Crypto", "Price", "Market_Cap"), ["run_date", "Crypto"], "left")
    names = day_entries.select("run_date", "SerialNumber", F.col("data_key").alias("Symbol"), F.col("CoinName").alias("Full_Name"))
    return names.join(quoted.drop("Crypto"), ["run_date", "SerialNumber"], "left").select(
        "run_date", "SerialNumber", "Symbol", "Full_Name", F.col("rank").cast("int").alias("rank"), "Price", "Market_Cap"
    )


def build_dim_names(responses: DataFrame) -> DataFrame:
    """Monthly symbol-to-name dimension, numbered in catalog document order.

    SerialNumber = entries on earlier pages of the run + position + 1.  Page
    sizes are counted when the pages are validated, so the offsets come from a
    window over the one-row-per-page metadata, before any body is joined back,
    and entries are never sorted or shuffled to be numbered.
    """
    parsed = R.with_root(responses, _with_offsets(monthly_pages(responses)), R.CATALOG_ROOT, schemas.CATALOG_ENTRY)
    ts = F.date_trunc("second", F.col("run_ts")).cast("timestamp_ntz")
    parts = calendar_parts(F.col("Timestamp"))
    return (
        parsed.select("run_ts", "offset", F.posexplode("root").alias("pos", "key", "entry"))
        .select(
            F.trunc("run_ts", "month").alias("run_month"),
            (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("SerialNumber"),
            F.col("key").alias("Symbol"),
            F.col("entry.CoinName").alias("Full_Name"),
            ts.alias("Timestamp"),
        )
        .select(
            "run_month",
            "SerialNumber",
            "Symbol",
            "Full_Name",
            "Timestamp",
            F.to_date("Timestamp").alias("Date"),
            parts["Month"].alias("Month"),
            parts["Year"].alias("Year"),
            parts["Month_Name"].alias("Month_Name"),
        )
    )


def top_by(day_entries: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Trading entries ranked 1..k per run_date by ``order``, then document order.

    A row_number filter plans as a partial and final ``WindowGroupLimit``: each
    task keeps at most k rows per date before the shuffle.
    """
    w = Window.partitionBy("run_date").orderBy(*order, F.col("batch_id"), F.col("pos"))
    return (
        day_entries.where(F.col("IsTrading"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )


def build_dim_top(responses: DataFrame, k: int = 50) -> DataFrame:
    """Daily top-k trading coins by mined supply, supply in scientific notation."""
    return top_from_entries(daily_entries(responses), k)


def top_from_entries(day_entries: DataFrame, k: int = 50) -> DataFrame:
    """The daily top-k list from entries of each day's latest catalog run."""
    top = top_by(day_entries, [F.col("supply").desc_nulls_last()], k)
    return top.select(
        "run_date",
        F.col("rank").cast("int").alias("rank"),
        "Symbol",
        "FullName",
        scientific_notation(F.col("supply")).alias("ScientificNotation_TotalCoinsMined"),
    )


def top_by_attribute(responses: DataFrame, attribute: str = "Symbol", k: int = 50, ascending: bool = True) -> DataFrame:
    """Daily top-k trading coins ordered by another catalog attribute, nulls last."""
    if attribute not in ATTRIBUTES:
        raise ValueError(f"attribute must be one of {ATTRIBUTES}")
    value = F.col(attribute).cast("string")
    order = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    top = top_by(daily_entries(responses), [order], k)
    return top.select(
        "run_date",
        F.col("rank").cast("int").alias("rank"),
        "Symbol",
        "FullName",
        value.alias("attribute_value"),
    )


def catalog_size(responses: DataFrame) -> DataFrame:
    """Pages, entries and trading entries of every run with an accepted page.

    Counted per page from the parsed map, with no explode, then summed per run.
    """
    pages = effective_pages(responses)
    parsed = R.with_root(responses, pages.select("response_id", "run_ts", "n_entries"), R.CATALOG_ROOT, schemas.CATALOG_ENTRY)
    per_page = parsed.select(
        "run_ts",
        F.size("root").alias("n"),
        F.size(F.filter(F.map_values("root"), lambda e: F.coalesce(e["IsTrading"], F.lit(False)))).alias("t"),
    )
    return per_page.groupBy("run_ts").agg(
        F.count("*").alias("pages"),
        F.sum("n").cast("bigint").alias("entries"),
        F.sum("t").cast("bigint").alias("trading"),
    )


def _null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    result = F.lit(True)
    for a, b in zip(left, right):
        result = result & a.eqNullSafe(b)
    return result


def coin_dimension_history(responses: DataFrame) -> DataFrame:
    """Slowly changing history of each coin's tracked attributes across catalog runs.

    A stretch starts where a key's tracked values differ from the previous run
    listing the key; valid_to is the start of the key's next stretch.
    """
    e = entries(responses).select("data_key", "run_ts", "batch_id", "pos", *TRACKED)
    by_key = Window.partitionBy("data_key").orderBy("run_ts", "batch_id", "pos")
    prev = [F.lag(c).over(by_key) for c in TRACKED]
    starts = e.withColumn("_first", F.row_number().over(by_key) == 1).withColumn(
        "_same", _null_safe_equal([F.col(c) for c in TRACKED], prev)
    ).where(F.col("_first") | ~F.col("_same"))
    by_key_start = Window.partitionBy("data_key").orderBy("run_ts", "batch_id", "pos")
    return starts.select(
        F.col("data_key").alias("Symbol"),
        *TRACKED,
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(by_key_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _status_text(flag: Column) -> Column:
    return F.when(flag.isNull(), F.lit("unknown")).when(flag, F.lit("true")).otherwise(F.lit("false"))


def trading_status_changes(responses: DataFrame) -> DataFrame:
    """Consecutive runs listing a key whose trading flag differs (null = unknown)."""
    e = entries(responses).select("data_key", "run_ts", "batch_id", "pos", _status_text(F.col("IsTrading")).alias("status"))
    by_key = Window.partitionBy("data_key").orderBy("run_ts", "batch_id", "pos")
    return (
        e.select(
            F.col("data_key").alias("Symbol"),
            F.lag("run_ts").over(by_key).alias("prev_run_ts"),
            "run_ts",
            F.lag("status").over(by_key).alias("previous"),
            F.col("status").alias("current"),
        )
        .where(F.col("previous").isNotNull() & (F.col("previous") != F.col("current")))
    )


def new_listings(responses: DataFrame) -> DataFrame:
    """First appearance of every catalog key, from its earliest run's entry.

    An aggregate with min_by combines map-side, so no key's rows are gathered.
    """
    e = entries(responses)
    order = F.struct("run_ts", "batch_id", "pos")
    first = e.groupBy("data_key").agg(F.min_by(F.struct("run_ts", "CoinName", "IsTrading"), order).alias("f"))
    return first.select(
        F.col("data_key").alias("Symbol"),
        F.col("f.run_ts").alias("first_run_ts"),
        F.col("f.CoinName").alias("CoinName"),
        F.col("f.IsTrading").alias("IsTrading"),
    )


def catalog_as_of(responses: DataFrame, as_of=None) -> DataFrame:
    """Each key's entry from the latest run at or before ``as_of`` that lists it.

    ``as_of`` defaults to the greatest run_ts with an accepted page, i.e. no cut.
    """
    pages = effective_pages(responses)
    if as_of is not None:
        pages = pages.where(F.col("run_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    e = entries(responses, pages)
    order = F.struct("run_ts", "batch_id", "pos")
    last = e.groupBy("data_key").agg(
        F.max_by(F.struct("run_ts", "CoinName", "FullName", "IsTrading", "supply"), order).alias("l")
    )
    return last.select(
        F.col("data_key").alias("Symbol"),
        F.col("l.run_ts").alias("run_ts"),
        F.col("l.CoinName").alias("CoinName"),
        F.col("l.FullName").alias("FullName"),
        F.col("l.IsTrading").alias("IsTrading"),
        F.col("l.supply").alias("supply"),
    )


def supply_growth_monthly(responses: DataFrame) -> DataFrame:
    """Change in each key's supply since the latest earlier monthly run listing it."""
    e = monthly_entries(responses).select("data_key", "run_month", "batch_id", "pos", "supply")
    w = Window.partitionBy("data_key").orderBy("run_month", "batch_id", "pos")
    change = F.col("supply") - F.col("prev_supply")
    return (
        e.select(
            F.col("data_key").alias("Symbol"),
            "run_month",
            F.lag("run_month").over(w).alias("prev_month"),
            "supply",
            F.lag("supply").over(w).alias("prev_supply"),
        )
        .where(F.col("prev_month").isNotNull() & (F.col("prev_month") < F.col("run_month")))
        .withColumn("change", change)
        .withColumn(
            "pct_change",
            F.when(F.col("prev_supply") != 0, F.col("change") / F.col("prev_supply")),
        )
    )


def case_colliding_symbols(responses: DataFrame) -> DataFrame:
    """Groups of distinct keys that are equal once lower-cased."""
    keys = entries(responses).select("data_key").distinct()
    return (
        keys.groupBy(F.lower("data_key").alias("folded"))
        .agg(F.array_sort(F.collect_list("data_key")).alias("symbols"), F.count("*").alias("n"))
        .where(F.col("n") >= 2)
    )


def symbol_key_mismatch(responses: DataFrame) -> DataFrame:
    """Entries whose own Symbol field is missing or differs from the Data key."""
    e = entries(responses)
    return e.where(F.col("Symbol").isNull() | (F.col("Symbol") != F.col("data_key"))).select(
        "run_ts", "batch_id", "data_key", "Symbol"
    )


def catalog_attribute_mix(responses: DataFrame) -> DataFrame:
    """Coins, trading coins and coins with supply per monthly run, category and algorithm."""
    e = monthly_entries(responses)
    return e.groupBy("run_month", "Categories", "Algorithm").agg(
        F.count("*").alias("coins"),
        F.count_if(F.coalesce(F.col("IsTrading"), F.lit(False))).alias("trading"),
        F.count_if(F.coalesce(F.col("supply") > 0, F.lit(False))).alias("with_supply"),
    )


def _top_dates(top: DataFrame) -> DataFrame:
    """Distinct run dates that have a top list, with their ordinal and predecessor.

    One row per date: a single sorted partition of this tiny table is fine.
    """
    dates = top.select("run_date").distinct()
    w = Window.orderBy("run_date")
    return dates.select(
        "run_date",
        F.lag("run_date").over(w).alias("prev_date"),
        F.row_number().over(w).alias("idx"),
    )


def top50_churn(top: DataFrame) -> DataFrame:
    """Coins entering and leaving the top list between consecutive run dates."""
    rows = top.where(F.col("Symbol").isNotNull()).groupBy("run_date", "Symbol").agg(F.min("rank").alias("rank"))
    dates = _top_dates(top).where(F.col("prev_date").isNotNull())
    current = rows.join(dates.select("run_date", "prev_date"), "run_date")
    previous = rows.join(
        dates.select(F.col("prev_date").alias("run_date"), F.col("run_date").alias("next_date")), "run_date"
    ).select(F.col("next_date").alias("run_date"), F.col("run_date").alias("prev_date"), "Symbol", F.col("rank").alias("prev_rank"))
    both = current.join(previous, ["run_date", "prev_date", "Symbol"], "full_outer")
    return both.where(F.col("rank").isNull() | F.col("prev_rank").isNull()).select(
        "run_date",
        "prev_date",
        "Symbol",
        F.when(F.col("rank").isNotNull(), F.lit("in")).otherwise(F.lit("out")).alias("change"),
        F.coalesce("rank", "prev_rank").cast("int").alias("rank"),
    )


def top50_membership(top: DataFrame) -> DataFrame:
    """Days listed, best rank, first and last date and longest streak per coin."""
    rows = top.where(F.col("Symbol").isNotNull()).groupBy("run_date", "Symbol").agg(F.min("rank").alias("rank"))
    idx = rows.join(_top_dates(top).select("run_date", "idx"), "run_date")
    w = Window.partitionBy("Symbol").orderBy("idx")
    islands = idx.withColumn("_island", F.col("idx") - F.row_number().over(w))
    streaks = islands.groupBy("Symbol", "_island").agg(
        F.count("*").alias("streak"),
        F.min("rank").alias("best"),
        F.min("run_date").alias("first"),
        F.max("run_date").alias("last"),
    )
    return streaks.groupBy("Symbol").agg(
        F.sum("streak").cast("bigint").alias("days"),
        F.min("best").cast("int").alias("best_rank"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.max("streak").cast("bigint").alias("longest_streak"),
    )


def batch_symbols(top: DataFrame, batch_size: int = 50, currencies=("USD",)) -> DataFrame:
    """Cut each day's ranked symbols into request batches of comma-joined symbols."""
    w = Window.partitionBy("run_date").orderBy("rank")
    numbered = top.where(F.col("Symbol").isNotNull()).withColumn("_n", F.row_number().over(w) - 1)
    batches = numbered.groupBy("run_date", F.floor(F.col("_n") / batch_size).cast("int").alias("batch_id")).agg(
        F.array_sort(F.collect_list(F.struct("_n", "Symbol"))).alias("_syms")
    )
    return batches.select(
        "run_date",
        "batch_id",
        F.array_join(F.transform("_syms", lambda s: s["Symbol"]), ",").alias("fsyms"),
        F.lit(",".join(currencies)).alias("tsyms"),
    )
