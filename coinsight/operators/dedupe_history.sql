-- One row per distinct history row.
SELECT DISTINCT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap,
       run_time AS Timestamp, run_day AS Day, run_month_abbr AS Month, run_year AS Year
FROM quote_history
