"""Declared schemas of the landed tables, the JSON payloads and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per landed API response (a catalog page or a quote batch).
RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# The same for responses fetched afterwards for older days.
LATE_RESPONSES = T.StructType([T.StructField(f.name, T.LongType()) if f.name == "batch_id" else f for f in RESPONSES.fields])

# The flat quote history appended by earlier daily runs.
LEGACY_HISTORY = T.StructType(
    [
        T.StructField("crypto", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("run_time", T.StringType()),
        T.StructField("run_day", T.StringType()),
        T.StructField("run_month_abbr", T.StringType()),
        T.StructField("run_year", T.LongType()),
    ]
)

# Legacy history column -> history column of the warehouse.
HISTORY_NAMES = {
    "crypto": "Crypto",
    "currency": "Currency",
    "price": "Price",
    "market_cap": "Market_Cap",
    "run_time": "Timestamp",
    "run_day": "Day",
    "run_month_abbr": "Month",
    "run_year": "Year",
}
HISTORY_COLUMNS = list(HISTORY_NAMES.values())

# Only the catalog fields the jobs use are declared; the parser skips the rest
# (descriptions can run to kilobytes).  A field of the wrong JSON type parses to
# null without losing the entry's other fields.
CATALOG_ENTRY = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("CoinName", T.StringType()),
        T.StructField("FullName", T.StringType()),
        T.StructField("IsTrading", T.BooleanType()),
        T.StructField("TotalCoinsMined", T.DoubleType()),
        T.StructField("Algorithm", T.StringType()),
        T.StructField("Categories", T.StringType()),
        T.StructField("ImageUrl", T.StringType()),
    ]
)
CATALOG_DATA = T.MapType(T.StringType(), CATALOG_ENTRY)

QUOTE_STATS = T.StructType(
    [
        T.StructField("PRICE", T.DoubleType()),
        T.StructField("MKTCAP", T.DoubleType()),
        T.StructField("VOLUME24HOUR", T.DoubleType()),
        T.StructField("LASTUPDATE", T.DoubleType()),
    ]
)
QUOTE_RAW = T.MapType(T.StringType(), T.MapType(T.StringType(), QUOTE_STATS))

# Warehouse history rows (quotes flattened from responses, or the legacy table).
HISTORY = T.StructType(
    [
        T.StructField("Crypto", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Market_Cap", T.DoubleType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Day", T.StringType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)

CHANGE_COLUMNS = [
    ("Price_Change_24Hours", 1),
    ("PriceChange_7Days", 7),
    ("PriceChange_15Days", 15),
    ("PriceChange_1Month", 30),
    ("PriceChange_3Months", 90),
    ("PriceChange_6Months", 180),
    ("PriceChange_1Year", 365),
]

# The five fiat quote currencies; every other currency is a counter coin.
FIAT_CURRENCIES = ["USD", "EUR", "JPY", "GBP", "KRW"]

# The flagship coin, quoted against many other coins.
FLAGSHIP = "KRL"
