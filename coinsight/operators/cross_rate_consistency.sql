-- The flagship's cross quotes against the ratio of both coins' USD prices.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history),
x AS (SELECT run_time, currency AS counter, price AS cross_price FROM q
      WHERE crypto = 'KRL' AND currency NOT IN ('USD', 'EUR', 'JPY', 'GBP', 'KRW') AND price > 0),
f AS (SELECT run_time, price AS fp FROM q WHERE crypto = 'KRL' AND currency = 'USD' AND price > 0),
c AS (SELECT run_time, crypto AS counter, price AS cp FROM q WHERE currency = 'USD' AND price > 0)
SELECT x.run_time AS Timestamp, x.counter, x.cross_price, fp / cp AS implied_price,
       x.cross_price / (fp / cp) - 1 AS deviation
FROM x JOIN f USING (run_time) JOIN c USING (run_time, counter)
