"""As-of join of history rows to the catalog.

For each history row the coin's entry from the latest catalog run at or before
the row's time is attached.  The as-of match is made on the distinct
(Crypto, Timestamp) keys, not on every row: a coin has at most one key per run,
so the window per coin stays the size of the run calendar even for the flagship,
whose rows spread over many counter currencies.  The matches are then
equi-joined back to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsight.functions.formats import text_to_timestamp


def asof_enrich_history(history: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """History rows with the latest earlier catalog run's name and supply."""
    keys = history.select("Crypto", "Timestamp").distinct().select(
        "Crypto", "Timestamp", text_to_timestamp(F.col("Timestamp")).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<catalog_run_ts:timestamp_ntz,FullName:string,supply:double>").alias("_entry"),
    )
    per_run = catalog_entries.groupBy(F.col("data_key").alias("Crypto"), "run_ts").agg(
        F.max_by(F.struct("FullName", "supply"), F.struct("batch_id", "pos")).alias("_e")
    )
    events = per_run.select(
        "Crypto",
        F.lit(None).cast("string").alias("Timestamp"),
        F.col("run_ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(
            F.col("run_ts").alias("catalog_run_ts"), F.col("_e.FullName").alias("FullName"), F.col("_e.supply").alias("supply")
        ).alias("_entry"),
    )
    w = Window.partitionBy("Crypto").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        keys.unionByName(events)
        .withColumn("_m", F.last("_entry", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select("Crypto", "Timestamp", "_m.catalog_run_ts", "_m.FullName", "_m.supply")
    )
    return history.join(matched, ["Crypto", "Timestamp"], "left").select(
        "Crypto", "Currency", "Price", "Market_Cap", "Timestamp", "catalog_run_ts", "FullName", "supply"
    )
