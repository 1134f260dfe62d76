-- Runs each series missed between its first and last run time.
WITH runs AS (
    SELECT run_time, row_number() OVER (ORDER BY run_time) AS idx
    FROM (SELECT DISTINCT run_time FROM quote_history)
),
s AS (SELECT DISTINCT crypto, currency, run_time FROM quote_history),
j AS (
    SELECT s.*, r.idx, r.idx - lag(r.idx) OVER (PARTITION BY crypto, currency ORDER BY r.idx) - 1 AS gap
    FROM s JOIN runs r USING (run_time)
)
SELECT crypto AS Crypto, currency AS Currency, min(run_time) AS first_ts, max(run_time) AS last_ts,
       count(*) AS present, max(idx) - min(idx) + 1 - count(*) AS missed, coalesce(max(gap), 0) AS longest_gap
FROM j GROUP BY ALL
