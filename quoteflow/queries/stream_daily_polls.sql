-- Raw polls per symbol and New York date of the market time.
SELECT symbol, CAST(timezone('America/New_York', to_timestamp(t)) AS DATE) AS trade_date, count(*) AS polls
FROM raw_quotes WHERE symbol IS NOT NULL AND t IS NOT NULL GROUP BY ALL
