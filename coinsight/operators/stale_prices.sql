-- Stretches of five or more consecutive rows with the same price.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price IS NOT NULL),
c AS (
    SELECT *, CASE WHEN price = lag(price) OVER (PARTITION BY crypto, currency ORDER BY run_time) THEN 0 ELSE 1 END AS brk
    FROM q
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY crypto, currency ORDER BY run_time ROWS UNBOUNDED PRECEDING) AS grp FROM c)
SELECT crypto AS Crypto, currency AS Currency, min(run_time) AS start_ts, max(run_time) AS end_ts,
       any_value(price) AS Price, count(*) AS length
FROM s GROUP BY crypto, currency, grp
HAVING count(*) >= 5
