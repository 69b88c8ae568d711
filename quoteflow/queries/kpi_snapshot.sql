-- Per symbol, the silver row fetched last (ties: latest market time).
WITH silver AS ({silver_quotes}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC NULLS LAST, market_timestamp_raw DESC) AS rn FROM silver)
SELECT symbol, current_price, change_amount, change_percent, day_open, day_high, day_low, prev_close,
       market_time_us AS market_time_local, fetched_at AS as_of_time
FROM ranked WHERE rn = 1
