-- Daily candles: vendor range as wick, first / last tick, mean tick price.
WITH silver AS ({silver_quotes})
SELECT symbol, CAST(market_time_us AS DATE) AS candle_time,
       min(day_low) AS candle_low, max(day_high) AS candle_high,
       first(current_price ORDER BY market_time_us, market_timestamp_raw) AS candle_open,
       first(current_price ORDER BY market_time_us DESC, market_timestamp_raw DESC) AS candle_close,
       avg(current_price) AS trend_line
FROM silver GROUP BY symbol, CAST(market_time_us AS DATE)
