-- Seven- and thirty-row moving averages of price per series.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price IS NOT NULL)
SELECT crypto AS Crypto, currency AS Currency, run_time AS Timestamp, price AS Price,
       CASE WHEN row_number() OVER w >= 7 THEN avg(price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
       CASE WHEN row_number() OVER w >= 30 THEN avg(price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma_30
FROM q
WINDOW w AS (PARTITION BY crypto, currency ORDER BY run_time)
