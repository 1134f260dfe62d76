-- The latest price on or before every calendar day between a series' first and last quote.
WITH q AS (
    SELECT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap, run_time AS Timestamp,
           CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS quoted
    FROM quote_history WHERE price IS NOT NULL
),
daily AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY Crypto, Currency, quoted ORDER BY Timestamp DESC) = 1),
days AS (
    SELECT Crypto, Currency, CAST(unnest(generate_series(min(quoted), max(quoted), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY Crypto, Currency
)
SELECT d.Crypto, d.Currency, d.day, p.Price, p.Market_Cap, CAST(d.day - p.quoted AS INTEGER) AS days_old
FROM days d ASOF JOIN daily p ON d.Crypto = p.Crypto AND d.Currency = p.Currency AND d.day >= p.quoted
