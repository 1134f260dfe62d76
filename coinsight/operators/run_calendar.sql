-- Every date from the first to the last run with run, row and series counts.
WITH h AS (SELECT *, CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM quote_history),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM h),
per AS (
    SELECT d AS date, count(DISTINCT run_time) AS runs, count(*) AS rows,
           count(DISTINCT [crypto, currency]) AS series, min(run_time) AS first_run, max(run_time) AS last_run
    FROM h GROUP BY d
),
dist AS (SELECT d AS date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM h) GROUP BY d)
SELECT days.date, coalesce(runs, 0) AS runs, coalesce(rows, 0) AS rows,
       coalesce(distinct_rows, 0) AS distinct_rows, coalesce(series, 0) AS series, first_run, last_run
FROM days LEFT JOIN per USING (date) LEFT JOIN dist USING (date)
