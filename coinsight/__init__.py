"""coinsight: a Spark-native warehouse for daily digital-asset market data.

Landed coin-catalog pages and price-quote batches become a partitioned Parquet
star schema (a monthly name dimension, a daily top-coin dimension, a quote
history, daily snapshots, a ranked daily fact and a price-change table), plus a
library of analytics over the quote history.  Every transform is a function from
DataFrames to a DataFrame; jobs in :mod:`coinsight.plans` read tables, call the
transforms and write results; :mod:`coinsight.streaming` keeps the tables current
with Structured Streaming.
"""

__all__ = ["session", "schemas"]
