-- Per run and fiat currency: coins, priced rows, total and lower-median positive cap.
WITH q AS (SELECT DISTINCT crypto, currency, price, market_cap, run_time FROM quote_history WHERE currency IN ('USD', 'EUR', 'JPY', 'GBP', 'KRW'))
SELECT run_time AS Timestamp, currency AS Currency,
       count(DISTINCT crypto) AS coins,
       count(price) AS priced,
       sum(market_cap) FILTER (WHERE market_cap > 0) AS total_market_cap,
       list_sort(list(market_cap) FILTER (WHERE market_cap > 0))[
           CAST(ceil(count(*) FILTER (WHERE market_cap > 0) / 2.0) AS BIGINT)] AS median_market_cap
FROM q GROUP BY ALL
