-- Daily OHLC of tick prices per symbol and New York date.
WITH silver AS ({silver_quotes}),
ticks AS (
  SELECT symbol, CAST(market_time_us AS DATE) AS trade_date, current_price AS p,
         market_time_us, market_timestamp_raw
  FROM silver WHERE current_price > 0 AND NOT isnan(current_price)
)
SELECT symbol, trade_date,
       first(p ORDER BY market_time_us, market_timestamp_raw) AS open,
       max(p) AS high, min(p) AS low,
       first(p ORDER BY market_time_us DESC, market_timestamp_raw DESC) AS close,
       max(market_time_us) AS last_tick_time
FROM ticks GROUP BY symbol, trade_date
