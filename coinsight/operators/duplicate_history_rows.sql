-- Distinct history rows that appear more than once, with their copy count.
SELECT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap,
       run_time AS Timestamp, run_day AS Day, run_month_abbr AS Month, run_year AS Year,
       count(*) AS copies
FROM quote_history
GROUP BY ALL
HAVING count(*) > 1
