-- History rows with the name and supply from the latest earlier catalog run.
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
per_run AS (
    SELECT data_key, run_ts, FullName, supply FROM entries
    QUALIFY row_number() OVER (PARTITION BY data_key, run_ts ORDER BY batch_id DESC, pos DESC) = 1
),
h AS (SELECT *, strptime(run_time, '%Y-%m-%d %H:%M:%S') AS t FROM quote_history)
SELECT h.crypto AS Crypto, h.currency AS Currency, h.price AS Price, h.market_cap AS Market_Cap, h.run_time AS Timestamp,
       m.run_ts AS catalog_run_ts, m.FullName, m.supply
FROM h ASOF LEFT JOIN per_run m ON m.data_key = h.crypto AND h.t >= m.run_ts
