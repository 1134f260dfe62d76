-- History rows left-joined to the monthly name dimension by symbol and month.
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
month_runs AS (SELECT max(run_ts) AS run_ts FROM cpages GROUP BY date_trunc('month', run_ts)),
month_entries AS (
    SELECT e.*, CAST(date_trunc('month', e.run_ts) AS DATE) AS run_month
    FROM entries e JOIN month_runs USING (run_ts)
),
dim AS (
    SELECT run_month, data_key AS Symbol, CoinName AS Full_Name,
           row_number() OVER (PARTITION BY run_month ORDER BY batch_id, pos) AS SerialNumber
    FROM month_entries
),
h AS (
    SELECT *, CAST(date_trunc('month', strptime(run_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS run_month FROM quote_history
)
SELECT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap, run_time AS Timestamp,
       run_day AS Day, run_month_abbr AS Month, run_year AS Year, h.run_month, dim.Full_Name, dim.SerialNumber
FROM h LEFT JOIN dim ON dim.Symbol = h.crypto AND dim.run_month = h.run_month
