-- Series and dates whose earliest and latest runs of the day both have prices.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time, CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS date FROM quote_history),
d AS (
    SELECT crypto, currency, date, count(DISTINCT run_time) AS runs,
           min(run_time) AS first_ts, max(run_time) AS last_ts
    FROM q GROUP BY ALL
)
SELECT d.crypto AS Crypto, d.currency AS Currency, d.date, first_ts, last_ts,
       f.price AS first_price, l.price AS last_price,
       CASE WHEN f.price <> 0 THEN (l.price - f.price) / f.price END AS rel_diff
FROM d
JOIN q f ON f.crypto = d.crypto AND f.currency = d.currency AND f.run_time = d.first_ts
JOIN q l ON l.crypto = d.crypto AND l.currency = d.currency AND l.run_time = d.last_ts
WHERE runs >= 2 AND f.price IS NOT NULL AND l.price IS NOT NULL
