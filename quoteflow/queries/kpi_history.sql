-- KPI columns of every silver row.
WITH silver AS ({silver_quotes})
SELECT symbol, current_price, change_amount, change_percent, day_open, day_high, day_low, prev_close,
       market_time_us AS market_time_local, market_time_utc, fetched_at AS as_of_time
FROM silver
