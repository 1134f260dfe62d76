-- How late responses landed after their run, per endpoint and run date.
WITH landed AS (
    SELECT 'catalog' AS endpoint, run_ts, landed_at FROM catalog_responses
    UNION ALL
    SELECT 'quotes', run_ts, landed_at FROM quote_responses
),
d AS (SELECT endpoint, CAST(run_ts AS DATE) AS run_date, date_diff('second', run_ts, landed_at) AS delay FROM landed)
SELECT endpoint, run_date, count(*) AS responses, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) AS max_delay_s, list_sort(list(delay))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS median_delay_s
FROM d GROUP BY ALL
