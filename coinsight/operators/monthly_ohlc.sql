-- Monthly open, high, low, close and distinct priced run times per series.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price IS NOT NULL)
SELECT crypto AS Crypto, currency AS Currency, CAST(date_trunc('month', strptime(run_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
       arg_min(price, run_time) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, run_time) AS close, count(DISTINCT run_time) AS quotes
FROM q GROUP BY ALL
