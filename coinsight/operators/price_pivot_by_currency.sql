-- Each coin's price in the five fiat currencies per run.
SELECT crypto AS Crypto, run_time AS Timestamp,
       max(price) FILTER (WHERE currency = 'USD') AS USD,
       max(price) FILTER (WHERE currency = 'EUR') AS EUR,
       max(price) FILTER (WHERE currency = 'JPY') AS JPY,
       max(price) FILTER (WHERE currency = 'GBP') AS GBP,
       max(price) FILTER (WHERE currency = 'KRW') AS KRW
FROM quote_history WHERE currency IN ('USD', 'EUR', 'JPY', 'GBP', 'KRW')
GROUP BY ALL
