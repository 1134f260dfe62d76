-- Validity intervals of each key's tracked catalog attributes.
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
    SELECT *, row_number() OVER w AS rn,
           lag(CoinName) OVER w AS c0, lag(FullName) OVER w AS c1, lag(IsTrading) OVER w AS c2,
           lag(Algorithm) OVER w AS c3, lag(Categories) OVER w AS c4
    FROM entries WINDOW w AS (PARTITION BY data_key ORDER BY run_ts, batch_id, pos)
),
starts AS (
    SELECT * FROM s
    WHERE rn = 1 OR CoinName IS DISTINCT FROM c0 OR FullName IS DISTINCT FROM c1 OR IsTrading IS DISTINCT FROM c2
       OR Algorithm IS DISTINCT FROM c3 OR Categories IS DISTINCT FROM c4
)
SELECT data_key AS Symbol, CoinName, FullName, IsTrading, Algorithm, Categories, run_ts AS valid_from,
       lead(run_ts) OVER w AS valid_to, lead(run_ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY data_key ORDER BY run_ts, batch_id, pos)
