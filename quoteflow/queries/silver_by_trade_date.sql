-- Silver with its New York trade date.
WITH silver AS ({silver_quotes})
SELECT *, CAST(market_time_us AS DATE) AS trade_date FROM silver
