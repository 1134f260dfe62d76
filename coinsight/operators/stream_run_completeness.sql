-- Per quote run: responses, batches, accepted and failed batches, replayed copies.
WITH landed AS (
    SELECT 'catalog' AS endpoint, '$.Data' AS root, * FROM catalog_responses
    UNION ALL
    SELECT 'quotes', '$.RAW', * FROM quote_responses
),
judged AS (
    SELECT endpoint, response_id, run_ts, batch_id, status_code, landed_at, body,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT'
                 OR json_type(json_extract(body, root)) IS DISTINCT FROM 'OBJECT' THEN 'missing_root'
            WHEN len(json_keys(json_extract(body, root)))
                 <> len(list_distinct(json_keys(json_extract(body, root)))) THEN 'duplicate_key'
        END AS reason
    FROM landed
)
SELECT run_ts, count(*) AS responses, count(DISTINCT batch_id) AS batches,
       count(DISTINCT batch_id) FILTER (WHERE reason IS NULL) AS accepted_batches,
       count(DISTINCT batch_id) - count(DISTINCT batch_id) FILTER (WHERE reason IS NULL) AS failed_batches,
       count(*) - count(DISTINCT [CAST(batch_id AS VARCHAR), body]) AS duplicates
FROM judged WHERE endpoint = 'quotes' GROUP BY run_ts
