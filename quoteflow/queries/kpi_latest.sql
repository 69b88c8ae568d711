-- Per symbol, the history row with the latest market time.
WITH history AS ({kpi_history}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY market_time_utc DESC) AS rn FROM history)
SELECT symbol, current_price, change_amount, change_percent, day_open, day_high, day_low, prev_close,
       market_time_local, as_of_time
FROM ranked WHERE rn = 1
