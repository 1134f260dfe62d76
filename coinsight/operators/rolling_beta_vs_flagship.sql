-- Ninety-row rolling beta of each coin's USD log returns against the flagship's.
WITH q AS (SELECT DISTINCT crypto, price, run_time FROM quote_history WHERE currency = 'USD' AND price > 0),
r AS (SELECT crypto, run_time, ln(price / lag(price) OVER (PARTITION BY crypto ORDER BY run_time)) AS r FROM q),
f AS (SELECT run_time, r AS f FROM r WHERE crypto = 'KRL' AND r IS NOT NULL),
p AS (SELECT r.crypto, r.run_time, r.r, f.f FROM r JOIN f USING (run_time) WHERE r.crypto <> 'KRL' AND r.r IS NOT NULL)
SELECT crypto AS Crypto, run_time AS Timestamp,
       CASE WHEN count(*) OVER w = 90 AND var_samp(f) OVER w <> 0 THEN covar_samp(r, f) OVER w / var_samp(f) OVER w END AS beta_90
FROM p
WINDOW w AS (PARTITION BY crypto ORDER BY run_time ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
