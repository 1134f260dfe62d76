-- Per date: rows, repeated rows, null prices, null and zero market caps.
WITH h AS (SELECT *, CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS date FROM quote_history),
distinct_rows AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM h) GROUP BY date)
SELECT h.date,
       count(*) AS rows,
       count(*) - any_value(d.n) AS duplicate_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE market_cap IS NULL) AS null_market_cap,
       count(*) FILTER (WHERE market_cap = 0) AS zero_market_cap
FROM h JOIN distinct_rows d USING (date)
GROUP BY h.date
