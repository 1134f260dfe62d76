-- Each series' row with the greatest run time among priced rows.
SELECT crypto AS Crypto, currency AS Currency, price AS Price, market_cap AS Market_Cap, run_time AS Timestamp
FROM quote_history
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crypto, currency ORDER BY run_time DESC) = 1
