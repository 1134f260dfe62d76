-- The flagship coin's share of the total positive USD market cap per run.
WITH q AS (SELECT DISTINCT crypto, market_cap, run_time FROM quote_history WHERE currency = 'USD' AND market_cap > 0)
SELECT run_time AS Timestamp, sum(market_cap) AS total,
       max(market_cap) FILTER (WHERE crypto = 'KRL') AS krl,
       max(market_cap) FILTER (WHERE crypto = 'KRL') / sum(market_cap) AS share,
       count(*) AS coins
FROM q GROUP BY run_time
HAVING max(market_cap) FILTER (WHERE crypto = 'KRL') IS NOT NULL
