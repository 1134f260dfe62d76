-- Each older day's catalog in document order, with the ranks and quotes of its top coins.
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
    FROM catalog_backfills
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
    SELECT run_date, CAST(rank AS INTEGER) AS rank, batch_id, pos, Symbol, FullName,
           CASE WHEN supply IS NOT NULL THEN printf('%e', supply) END AS ScientificNotation_TotalCoinsMined
    FROM ranked WHERE rank <= 50
),
qchecked AS (
    SELECT *,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT'
                 OR json_type(json_extract(body, '$.RAW')) IS DISTINCT FROM 'OBJECT' THEN 'missing_root'
            WHEN len(json_keys(json_extract(body, '$.RAW')))
                 <> len(list_distinct(json_keys(json_extract(body, '$.RAW')))) THEN 'duplicate_key'
        END AS reason
    FROM quote_backfills
),
qpages AS (
    SELECT * FROM qchecked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts, batch_id ORDER BY landed_at DESC, response_id DESC) = 1
),
qentries AS (
    SELECT b.response_id, b.run_ts, b.batch_id, b.landed_at, s.key AS Crypto, c.key AS Currency,
           CASE WHEN json_type(c.value, '$.PRICE') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(c.value, '$.PRICE') AS DOUBLE) END AS PRICE,
           CASE WHEN json_type(c.value, '$.MKTCAP') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(c.value, '$.MKTCAP') AS DOUBLE) END AS MKTCAP,
           CASE WHEN json_type(c.value, '$.VOLUME24HOUR') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(c.value, '$.VOLUME24HOUR') AS DOUBLE) END AS VOLUME24HOUR,
           CASE WHEN json_type(c.value, '$.LASTUPDATE') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(c.value, '$.LASTUPDATE') AS DOUBLE) END AS LASTUPDATE
    FROM qpages b, json_each(json_extract(b.body, '$.RAW')) s, json_each(s.value) c
),
hist AS (
    SELECT e.Crypto, e.Currency, e.PRICE AS Price, e.MKTCAP AS Market_Cap,
           strftime(e.run_ts, '%Y-%m-%d %H:%M:%S') AS Timestamp, CAST(day(e.run_ts) AS VARCHAR) AS Day,
           strftime(e.run_ts, '%b') AS Month, CAST(year(e.run_ts) AS BIGINT) AS Year, CAST(e.run_ts AS DATE) AS run_date,
           e.landed_at, e.response_id, e.batch_id
    FROM qentries e
    WHERE e.Currency = 'USD'
      AND EXISTS (SELECT 1 FROM top t WHERE t.run_date = CAST(e.run_ts AS DATE) AND t.Symbol = e.Crypto)
),
snapshot AS (
    SELECT * FROM hist QUALIFY Timestamp = max(Timestamp) OVER (PARTITION BY run_date)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY batch_id, pos) AS SerialNumber FROM day_entries
)
SELECT n.run_date, n.SerialNumber, n.data_key AS Symbol, n.CoinName AS Full_Name, t.rank, q.Price, q.Market_Cap
FROM numbered n
LEFT JOIN top t ON t.run_date = n.run_date AND t.batch_id = n.batch_id AND t.pos = n.pos
LEFT JOIN snapshot q ON q.run_date = t.run_date AND q.Crypto = t.Symbol
