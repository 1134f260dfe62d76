-- Each day's top symbols in request batches of 50.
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
day_runs AS (SELECT max(run_ts) AS run_ts FROM cpages GROUP BY CAST(run_ts AS DATE)),
day_entries AS (
    SELECT e.*, CAST(e.run_ts AS DATE) AS run_date FROM entries e JOIN day_runs USING (run_ts)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY supply DESC NULLS LAST, batch_id, pos) AS rank
    FROM day_entries WHERE IsTrading
),
top AS (
    SELECT run_date, CAST(rank AS INTEGER) AS rank, Symbol, FullName,
           CASE WHEN supply IS NOT NULL THEN printf('%e', supply) END AS ScientificNotation_TotalCoinsMined
    FROM ranked WHERE rank <= 50
),
n AS (SELECT run_date, Symbol, row_number() OVER (PARTITION BY run_date ORDER BY rank) - 1 AS i FROM top WHERE Symbol IS NOT NULL)
SELECT run_date, CAST(i // 50 AS INTEGER) AS batch_id, string_agg(Symbol, ',' ORDER BY i) AS fsyms, 'USD' AS tsyms
FROM n GROUP BY ALL
