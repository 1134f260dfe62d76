-- Each coin's latest USD market cap of a month, summed by category and algorithm with subtotals.
WITH cchecked AS (
    SELECT *,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT'
                 OR json_type(json_extract(body, '$.Data')) IS DISTINCT FROM 'OBJECT' THEN 'missing_root'
            WHEN len(json_keys(json_extract(body, '$.Data')))
                 <> len(list_distinct(json_keys(json_extract(body, '$.Data')))) THEN 'duplicate_key'
        END AS reason
    FROM catalog_responses
),
cpages AS (
    SELECT * FROM cchecked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts, batch_id ORDER BY landed_at DESC, response_id DESC) = 1
),
entries AS (
    SELECT p.run_ts, p.batch_id,
           row_number() OVER (PARTITION BY p.response_id ORDER BY j.id) - 1 AS pos,
           j.key AS data_key,
           CASE WHEN json_type(j.value, '$.Categories') = 'VARCHAR' THEN json_extract_string(j.value, '$.Categories') END AS Category,
           CASE WHEN json_type(j.value, '$.Algorithm') = 'VARCHAR' THEN json_extract_string(j.value, '$.Algorithm') END AS Algorithm
    FROM cpages p, json_each(json_extract(p.body, '$.Data')) j
),
month_runs AS (SELECT max(run_ts) AS run_ts FROM cpages GROUP BY date_trunc('month', run_ts)),
attributes AS (
    SELECT CAST(date_trunc('month', run_ts) AS DATE) AS run_month, data_key, Category, Algorithm
    FROM entries JOIN month_runs USING (run_ts)
    QUALIFY row_number() OVER (PARTITION BY run_ts, data_key ORDER BY batch_id DESC, pos DESC) = 1
),
latest AS (
    SELECT CAST(date_trunc('month', strptime(run_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS run_month, crypto, market_cap
    FROM quote_history WHERE currency = 'USD' AND market_cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_month, crypto ORDER BY run_time DESC) = 1
)
SELECT l.run_month,
       CASE grouping(a.Category, a.Algorithm) WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'algorithm' ELSE 'month' END AS level,
       a.Category, a.Algorithm, count(*) AS coins, sum(l.market_cap) AS Market_Cap
FROM latest l LEFT JOIN attributes a ON a.run_month = l.run_month AND a.data_key = l.crypto
GROUP BY GROUPING SETS ((l.run_month, a.Category, a.Algorithm), (l.run_month, a.Category), (l.run_month, a.Algorithm), (l.run_month))
