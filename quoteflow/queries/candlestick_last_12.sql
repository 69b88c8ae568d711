-- Candles of each symbol's twelve latest dates.
WITH candles AS ({candlestick}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY candle_time DESC) AS rn FROM candles)
SELECT symbol, candle_time, candle_low, candle_high, candle_open, candle_close, trend_line
FROM ranked WHERE rn <= 12
