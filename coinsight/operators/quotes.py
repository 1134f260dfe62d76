"""Price-quote transforms: flatten batches, build history, snapshots and the daily fact.

Quote batches are validated and de-duplicated on metadata first; only the
effective batches are parsed.  ``RAW`` is a map symbol -> currency -> stats, so
two explodes give one row per symbol and currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsight import schemas
from coinsight.functions.formats import epoch_seconds, run_labels, seconds_between, timestamp_text
from coinsight.functions.stats import lower_median
from coinsight.sources import responses as R

HISTORY_OUT = ["Crypto", "Currency", "Price", "Market_Cap", "Timestamp", "Day", "Month", "Year", "run_date"]


def effective_batches(responses: DataFrame) -> DataFrame:
    """Narrow metadata of the effective accepted response of every quote batch."""
    return R.effective_meta(responses, R.QUOTE_ROOT)


def quote_entries(responses: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """One row per symbol and currency of the effective batches.

    Columns: response_id, run_ts, run_date, batch_id, landed_at, Crypto, Currency,
    PRICE, MKTCAP, VOLUME24HOUR, LASTUPDATE (numbers, null when not JSON numbers).
    """
    if batches is None:
        batches = effective_batches(responses)
    keep = ["response_id", "run_ts", "run_date", "batch_id", "landed_at"]
    parsed = R.with_root(responses, batches.select(*keep, "n_entries"), R.QUOTE_ROOT, schemas.QUOTE_RAW.valueType)
    by_symbol = parsed.select(*keep, F.explode("root").alias("Crypto", "_currencies"))
    return by_symbol.select(
        "response_id",
        "run_ts",
        "run_date",
        "batch_id",
        "landed_at",
        "Crypto",
        F.explode("_currencies").alias("Currency", "_s"),
    ).select(
        "response_id",
        "run_ts",
        "run_date",
        "batch_id",
        "landed_at",
        "Crypto",
        "Currency",
        *[F.col(f"_s.{f.name}").alias(f.name) for f in schemas.QUOTE_STATS.fields],
    )


def restrict_to_universe(entries: DataFrame, top: DataFrame, currencies=("USD",)) -> DataFrame:
    """Keep quotes of each day's top coins (exact symbol) in the target currencies."""
    universe = top.where(F.col("Symbol").isNotNull()).select("run_date", F.col("Symbol").alias("Crypto"))
    return entries.where(F.col("Currency").isin(list(currencies))).join(universe, ["run_date", "Crypto"], "left_semi")


def as_history(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Quote entries as warehouse history rows stamped with their run time."""
    labels = run_labels(F.col("run_ts"))
    return entries.select(
        "Crypto",
        "Currency",
        F.col("PRICE").alias("Price"),
        F.col("MKTCAP").alias("Market_Cap"),
        timestamp_text(F.col("run_ts")).alias("Timestamp"),
        labels["Day"].alias("Day"),
        labels["Month"].alias("Month"),
        labels["Year"].alias("Year"),
        "run_date",
        *(extra or []),
    )


def build_quote_history(quote_responses: DataFrame, top: DataFrame, currencies=("USD",)) -> DataFrame:
    """History rows of every run: each day's top coins in the target currencies."""
    return as_history(restrict_to_universe(quote_entries(quote_responses), top, currencies))


def latest_run_rows(history: DataFrame) -> DataFrame:
    """Rows of each run_date's latest Timestamp only (the daily snapshot).

    The latest time per date is an aggregate (one row per date) joined back, so
    rows are not sorted by date.
    """
    last = history.groupBy("run_date").agg(F.max("Timestamp").alias("Timestamp"))
    return history.join(last, ["run_date", "Timestamp"], "left_semi")


def build_daily_fact(quotes: DataFrame, top: DataFrame, now=None, include_price: bool = False) -> DataFrame:
    """Daily ranked table: snapshot quotes joined to the day's top coins.

    SNo numbers each date's rows by Market_Cap ascending (nulls first), ties by
    Crypto, Currency, Crypto_Name, then TotalCoinsMined.  CurrentTimestamp is one
    processing time per job run, ``now`` if given.
    """
    dim = top.select(
        "run_date",
        F.col("Symbol").alias("Crypto"),
        F.col("FullName").alias("Crypto_Name"),
        F.col("ScientificNotation_TotalCoinsMined").alias("TotalCoinsMined"),
    )
    joined = quotes.join(dim, ["run_date", "Crypto"], "left")
    w = Window.partitionBy("run_date").orderBy(
        F.col("Market_Cap").asc_nulls_first(), "Crypto", "Currency", "Crypto_Name", "TotalCoinsMined"
    )
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    cols = [
        "run_date",
        F.row_number().over(w).cast("int").alias("SNo"),
        "Crypto",
        "Crypto_Name",
        "Currency",
        "Market_Cap",
        "TotalCoinsMined",
        "Day",
        "Month",
        "Year",
        stamp.alias("CurrentTimestamp"),
    ]
    if include_price:
        cols.append(F.col("Price").alias("Crypto_Price"))
    return joined.select(*cols)


def ranked_with_changes(quotes: DataFrame, top: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot quotes with coin names, price changes and their rank by market cap.

    A quote finds its changes by all its values; equal quotes are numbered, so each gets one row's.
    """
    same = ["Crypto", "Currency", "Timestamp", "Price", "Market_Cap"]
    names = [name for name, _ in schemas.CHANGE_COLUMNS]
    # A null can't be joined on; a struct as text keeps null apart from every value.
    key = F.to_json(F.struct(*same))
    found = changes.select(key.alias("_quote"), *names)
    found = found.withColumn("_copy", F.row_number().over(Window.partitionBy("_quote").orderBy(*names)))
    quotes = quotes.withColumn("_quote", key).withColumn("_copy", F.row_number().over(Window.partitionBy("_quote").orderBy("run_date")))
    dim = top.select("run_date", F.col("Symbol").alias("Crypto"), F.col("FullName").alias("Crypto_Name"), F.col("ScientificNotation_TotalCoinsMined").alias("TotalCoinsMined"))
    rows = quotes.join(found, ["_quote", "_copy"], "left").join(dim, ["run_date", "Crypto"], "left")
    columns = ["Crypto", "Crypto_Name", "Currency", "Price", "Market_Cap", "TotalCoinsMined", *names]
    order = Window.partitionBy("run_date").orderBy("Market_Cap", "Crypto", "Currency", *[c for c in columns if c not in ("Market_Cap", "Crypto", "Currency")])
    return rows.select("run_date", F.row_number().over(order).alias("SNo"), *columns)


def quote_freshness(quote_responses: DataFrame) -> DataFrame:
    """Age of each run's quotes at request time, from the last-update field."""
    e = quote_entries(quote_responses)
    age = epoch_seconds("run_ts").cast("double") - F.col("LASTUPDATE")
    return (
        e.withColumn("_age", age)
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(F.col("LASTUPDATE").isNull()).alias("missing"),
            F.max("_age").cast("bigint").alias("max_age_s"),
            F.avg("_age").alias("mean_age_s"),
        )
    )


def volume_leaders(quote_responses: DataFrame, k: int = 20) -> DataFrame:
    """Per run, the k symbols with the largest 24-hour USD volume."""
    e = quote_entries(quote_responses).where((F.col("Currency") == "USD") & F.col("VOLUME24HOUR").isNotNull())
    w = Window.partitionBy("run_ts").orderBy(F.col("VOLUME24HOUR").desc(), F.col("Crypto"))
    return (
        e.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_ts", F.col("rank").cast("int").alias("rank"), "Crypto", F.col("VOLUME24HOUR").alias("volume"))
    )


def supply_consistency(snapshots: DataFrame, day_entries: DataFrame) -> DataFrame:
    """Supply implied by quotes (cap / price) against the catalog's mined supply."""
    catalog = day_entries.select("run_date", F.col("data_key").alias("Crypto"), F.col("supply").alias("catalog_supply"))
    q = snapshots.where((F.col("Price") > 0) & (F.col("Market_Cap") > 0))
    return (
        q.join(catalog, ["run_date", "Crypto"])
        .where(F.col("catalog_supply") > 0)
        .select(
            "run_date",
            "Crypto",
            (F.col("Market_Cap") / F.col("Price")).alias("implied_supply"),
            "catalog_supply",
        )
        .withColumn("ratio", F.col("implied_supply") / F.col("catalog_supply"))
    )


def late_landings(catalog: DataFrame, quotes: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """How late responses landed after their run, per endpoint and run date."""
    def delays(df: DataFrame, endpoint: str) -> DataFrame:
        return df.select(
            F.lit(endpoint).alias("endpoint"),
            F.to_date("run_ts").alias("run_date"),
            seconds_between("run_ts", "landed_at").alias("delay"),
        )

    both = delays(catalog, "catalog").unionByName(delays(quotes, "quotes"))
    return both.groupBy("endpoint", "run_date").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("delay") > late_after_s).alias("late"),
        F.max("delay").cast("bigint").alias("max_delay_s"),
        lower_median("delay").cast("bigint").alias("median_delay_s"),
    )


def run_completeness(quote_responses: DataFrame) -> DataFrame:
    """Per run: responses, batches, accepted and failed batches, replayed copies.

    Copies are found by the SHA-256 checksum of the body, so bodies are compared
    without being shuffled.
    """
    c = quote_responses.select(
        "run_ts",
        "batch_id",
        R.reject_reason(R.QUOTE_ROOT).alias("reason"),
        F.sha2("body", 256).alias("_h"),
    )
    per_batch = c.groupBy("run_ts", "batch_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("reason").isNull()).alias("ok"),
        F.count_distinct(F.col("_h")).alias("bodies"),
    )
    return per_batch.groupBy("run_ts").agg(
        F.sum("n").cast("bigint").alias("responses"),
        F.count("*").alias("batches"),
        F.count_if(F.col("ok") > 0).alias("accepted_batches"),
        F.count_if(F.col("ok") == 0).alias("failed_batches"),
        (F.sum("n") - F.sum("bodies")).cast("bigint").alias("duplicates"),
    )


def refetch_list(catalog_responses: DataFrame, quote_responses: DataFrame) -> DataFrame:
    """Pages and batches that have responses but no accepted one: the list to fetch again.

    ``attempts`` counts all responses, replayed copies included; the last reason is
    that of the response that landed last, then of the highest id.
    """

    def missing(responses: DataFrame, root: str, endpoint: str) -> DataFrame:
        last = F.struct("landed_at", "response_id")
        return (
            R.classify(responses, root)
            .groupBy("run_ts", "batch_id")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(F.col("reason").isNull()).alias("_accepted"),
                F.max_by("reason", last).alias("last_reason"),
                F.max("landed_at").alias("last_landed_at"),
            )
            .where(F.col("_accepted") == 0)
            .select(F.lit(endpoint).alias("endpoint"), "run_ts", "batch_id", "attempts", "last_reason", "last_landed_at")
        )

    return missing(catalog_responses, R.CATALOG_ROOT, "catalog").unionByName(missing(quote_responses, R.QUOTE_ROOT, "quotes"))
