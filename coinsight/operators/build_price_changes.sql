-- Price minus the price n rows earlier in each series, for seven horizons.
WITH h AS (SELECT *, CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS Date_column FROM quote_history)
SELECT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap,
       run_time AS Timestamp, run_day AS Day, run_month_abbr AS Month, run_year AS Year, Date_column,
       price - lag(price, 1) OVER w AS Price_Change_24Hours,
       price - lag(price, 7) OVER w AS PriceChange_7Days,
       price - lag(price, 15) OVER w AS PriceChange_15Days,
       price - lag(price, 30) OVER w AS PriceChange_1Month,
       price - lag(price, 90) OVER w AS PriceChange_3Months,
       price - lag(price, 180) OVER w AS PriceChange_6Months,
       price - lag(price, 365) OVER w AS PriceChange_1Year
FROM h
WINDOW w AS (PARTITION BY crypto, currency ORDER BY Date_column, run_time)
