-- First and last positive price of each year and the return between them.
WITH q AS (SELECT DISTINCT crypto, currency, price, run_time, run_year FROM quote_history WHERE price > 0)
SELECT crypto AS Crypto, currency AS Currency, run_year AS Year,
       arg_min(price, run_time) AS first_price, arg_max(price, run_time) AS last_price,
       arg_max(price, run_time) / arg_min(price, run_time) - 1 AS ret,
       count(DISTINCT run_time) AS quotes
FROM q GROUP BY ALL
