-- Log returns more than ten median deviations from the series' median return.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price > 0),
r AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY crypto, currency ORDER BY run_time)) AS r FROM q
),
rr AS (SELECT * FROM r WHERE r IS NOT NULL),
m AS (SELECT crypto, currency, median(r) AS med FROM rr GROUP BY ALL),
dv AS (SELECT rr.*, abs(r - med) AS dev, med FROM rr JOIN m USING (crypto, currency)),
md AS (SELECT crypto, currency, median(dev) AS mad FROM dv GROUP BY ALL)
SELECT crypto AS Crypto, currency AS Currency, run_time AS Timestamp, r, dev / mad AS score
FROM dv JOIN md USING (crypto, currency)
WHERE mad > 0 AND dev > 10 * mad
