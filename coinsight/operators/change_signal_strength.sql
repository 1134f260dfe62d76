-- Correlation of the ranks of past and next price changes across coins, per run and horizon.
WITH q AS (SELECT DISTINCT crypto, price, run_time FROM quote_history WHERE currency = 'USD'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY crypto ORDER BY run_time) AS n FROM q),
moves AS (
    SELECT now.run_time AS Timestamp, h.horizon, now.price / old.price AS past, new.price / now.price AS following
    FROM numbered now
    CROSS JOIN (SELECT unnest([1, 7, 15, 30, 90, 180, 365]) AS horizon) h
    JOIN numbered old ON old.crypto = now.crypto AND old.n = now.n - h.horizon
    JOIN numbered new ON new.crypto = now.crypto AND new.n = now.n + 1
    WHERE old.price > 0 AND now.price > 0 AND new.price > 0
),
ranks AS (
    SELECT Timestamp, horizon,
           rank() OVER (PARTITION BY Timestamp, horizon ORDER BY past) + (count(*) OVER (PARTITION BY Timestamp, horizon, past) - 1) / 2.0 AS a,
           rank() OVER (PARTITION BY Timestamp, horizon ORDER BY following) + (count(*) OVER (PARTITION BY Timestamp, horizon, following) - 1) / 2.0 AS b
    FROM moves
)
SELECT Timestamp, CAST(horizon AS INTEGER) AS horizon, count(*) AS coins,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rank_correlation
FROM ranks GROUP BY Timestamp, horizon
