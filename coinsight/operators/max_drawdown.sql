-- Largest fall from a running peak per series, with peak and trough times.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time FROM quote_history WHERE price > 0),
d AS (
    SELECT *, 1 - price / max(price) OVER (PARTITION BY crypto, currency ORDER BY run_time
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd,
           max(price) OVER (PARTITION BY crypto, currency ORDER BY run_time
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM q
),
t AS (
    SELECT * FROM d
    QUALIFY row_number() OVER (PARTITION BY crypto, currency ORDER BY dd DESC, run_time) = 1
)
SELECT t.crypto AS Crypto, t.currency AS Currency, greatest(t.dd, 0.0) AS max_drawdown,
       CASE WHEN t.dd > 0 THEN (SELECT min(p.run_time) FROM q p WHERE p.crypto = t.crypto AND p.currency = t.currency
                                AND p.price = t.peak AND p.run_time <= t.run_time) END AS peak_ts,
       CASE WHEN t.dd > 0 THEN t.run_time END AS trough_ts
FROM t
