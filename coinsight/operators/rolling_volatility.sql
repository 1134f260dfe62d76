-- Sample standard deviation of the last thirty log returns per series.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price > 0),
r AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY crypto, currency ORDER BY run_time)) AS r
    FROM q
)
SELECT crypto AS Crypto, currency AS Currency, run_time AS Timestamp,
       CASE WHEN count(r) OVER w = 30 THEN stddev_samp(r) OVER w END AS vol_30
FROM r
WINDOW w AS (PARTITION BY crypto, currency ORDER BY run_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
