-- Age of each run's quotes at request time from the last-update field.
WITH qchecked AS (
    SELECT *,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT'
                 OR json_type(json_extract(body, '$.RAW')) IS DISTINCT FROM 'OBJECT' THEN 'missing_root'
            WHEN len(json_keys(json_extract(body, '$.RAW')))
                 <> len(list_distinct(json_keys(json_extract(body, '$.RAW')))) THEN 'duplicate_key'
        END AS reason
    FROM quote_responses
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
)
SELECT run_ts, count(*) AS quotes, count(*) FILTER (WHERE LASTUPDATE IS NULL) AS missing,
       CAST(trunc(max(epoch(run_ts) - LASTUPDATE)) AS BIGINT) AS max_age_s, avg(epoch(run_ts) - LASTUPDATE) AS mean_age_s
FROM qentries GROUP BY run_ts
