-- Chain-linked cap-weighted index of the 50 largest USD coins, from 1000.
WITH q AS (SELECT DISTINCT crypto, price, market_cap, run_time FROM quote_history WHERE currency = 'USD'),
runs AS (SELECT run_time, lag(run_time) OVER (ORDER BY run_time) AS prev FROM (SELECT DISTINCT run_time FROM q)),
cons AS (
    SELECT run_time, crypto, market_cap, price FROM q WHERE market_cap > 0 AND price > 0
    QUALIFY row_number() OVER (PARTITION BY run_time ORDER BY market_cap DESC, crypto) <= 50
),
f AS (
    SELECT r.run_time, sum(c.market_cap * n.price / c.price) / sum(c.market_cap) AS f, count(*) AS used
    FROM runs r JOIN cons c ON c.run_time = r.prev
    JOIN q n ON n.run_time = r.run_time AND n.crypto = c.crypto AND n.price > 0
    GROUP BY r.run_time
)
SELECT runs.run_time AS Timestamp,
       1000 * exp(sum(ln(coalesce(f.f, 1.0))) OVER (ORDER BY runs.run_time ROWS UNBOUNDED PRECEDING)) AS level,
       coalesce(f.used, 0) AS used
FROM runs LEFT JOIN f USING (run_time)
