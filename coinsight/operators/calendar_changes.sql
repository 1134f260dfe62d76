-- Price minus the series' latest price dated exactly n days earlier.
WITH h AS (SELECT *, CAST(strptime(run_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS Date_column FROM quote_history),
daily AS (
    SELECT crypto, currency, Date_column AS d, price AS ref FROM h
    QUALIFY row_number() OVER (PARTITION BY crypto, currency, Date_column ORDER BY run_time DESC) = 1
)
SELECT h.crypto AS Crypto, h.currency AS Currency, h.price AS Price, h.market_cap AS Market_Cap,
       h.run_time AS Timestamp, h.run_day AS Day, h.run_month_abbr AS Month, h.run_year AS Year, h.Date_column,
       h.price - r1.ref AS Price_Change_24Hours,
       h.price - r7.ref AS PriceChange_7Days,
       h.price - r15.ref AS PriceChange_15Days,
       h.price - r30.ref AS PriceChange_1Month,
       h.price - r90.ref AS PriceChange_3Months,
       h.price - r180.ref AS PriceChange_6Months,
       h.price - r365.ref AS PriceChange_1Year
FROM h
LEFT JOIN daily r1 ON r1.crypto = h.crypto AND r1.currency = h.currency AND r1.d = h.Date_column - 1
LEFT JOIN daily r7 ON r7.crypto = h.crypto AND r7.currency = h.currency AND r7.d = h.Date_column - 7
LEFT JOIN daily r15 ON r15.crypto = h.crypto AND r15.currency = h.currency AND r15.d = h.Date_column - 15
LEFT JOIN daily r30 ON r30.crypto = h.crypto AND r30.currency = h.currency AND r30.d = h.Date_column - 30
LEFT JOIN daily r90 ON r90.crypto = h.crypto AND r90.currency = h.currency AND r90.d = h.Date_column - 90
LEFT JOIN daily r180 ON r180.crypto = h.crypto AND r180.currency = h.currency AND r180.d = h.Date_column - 180
LEFT JOIN daily r365 ON r365.crypto = h.crypto AND r365.currency = h.currency AND r365.d = h.Date_column - 365
