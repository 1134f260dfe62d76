-- Each run's ten largest USD gainers and losers by one-row percentage change.
WITH q AS (SELECT DISTINCT crypto, price, run_time FROM quote_history WHERE currency = 'USD' AND price > 0),
m AS (
    SELECT crypto, run_time, price / lag(price) OVER (PARTITION BY crypto ORDER BY run_time) - 1 AS pct FROM q
),
p AS (SELECT * FROM m WHERE pct IS NOT NULL)
SELECT run_time AS Timestamp, 'gainer' AS direction,
       CAST(row_number() OVER (PARTITION BY run_time ORDER BY pct DESC, crypto) AS INTEGER) AS rank, crypto AS Crypto, pct
FROM p QUALIFY rank <= 10
UNION ALL
SELECT run_time, 'loser',
       CAST(row_number() OVER (PARTITION BY run_time ORDER BY pct ASC, crypto) AS INTEGER), crypto, pct
FROM p QUALIFY row_number() OVER (PARTITION BY run_time ORDER BY pct ASC, crypto) <= 10
