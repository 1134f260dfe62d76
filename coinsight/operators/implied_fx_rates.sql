-- Fiat rates implied by coins quoted in USD and another fiat in the same run.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price > 0),
r AS (
    SELECT o.run_time, o.currency, o.price / u.price AS rate
    FROM q o JOIN q u ON u.crypto = o.crypto AND u.run_time = o.run_time AND u.currency = 'USD'
    WHERE o.currency IN ('EUR', 'JPY', 'GBP', 'KRW')
)
SELECT run_time AS Timestamp, currency AS Currency, count(*) AS coins, median(rate) AS median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM r GROUP BY ALL
