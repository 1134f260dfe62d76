-- Consecutive runs listing a key whose trading flag differs.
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
           json_extract_string(j.value, '$.Symbol') AS Symbol,
           json_extract_string(j.value, '$.CoinName') AS CoinName,
           json_extract_string(j.value, '$.FullName') AS FullName,
           CASE WHEN json_type(j.value, '$.IsTrading') = 'BOOLEAN'
                THEN CAST(json_extract(j.value, '$.IsTrading') AS BOOLEAN) END AS IsTrading,
           CASE WHEN json_type(j.value, '$.TotalCoinsMined') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(j.value, '$.TotalCoinsMined') AS DOUBLE) END AS supply,
           json_extract_string(j.value, '$.Algorithm') AS Algorithm,
           json_extract_string(j.value, '$.Categories') AS Categories
    FROM cpages p, json_each(json_extract(p.body, '$.Data')) j
),
s AS (
    SELECT data_key, run_ts, batch_id, pos,
           CASE WHEN IsTrading IS NULL THEN 'unknown' WHEN IsTrading THEN 'true' ELSE 'false' END AS st
    FROM entries
),
l AS (
    SELECT data_key, lag(run_ts) OVER w AS prev_run_ts, run_ts, lag(st) OVER w AS previous, st AS current
    FROM s WINDOW w AS (PARTITION BY data_key ORDER BY run_ts, batch_id, pos)
)
SELECT data_key AS Symbol, prev_run_ts, run_ts, previous, current FROM l
WHERE previous IS NOT NULL AND previous <> current
