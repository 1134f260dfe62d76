-- Return of every positive quote since the first one of its series.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price > 0)
SELECT crypto AS Crypto, currency AS Currency, run_time AS Timestamp,
       first_value(run_time) OVER w AS base_ts,
       price / first_value(price) OVER w - 1 AS cum_return
FROM q
WINDOW w AS (PARTITION BY crypto, currency ORDER BY run_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
