-- The legacy history under the warehouse names, with its run date.
SELECT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap,
       run_time AS Timestamp, run_day AS Day, run_month_abbr AS Month, run_year AS Year,
       CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS run_date
FROM quote_history
