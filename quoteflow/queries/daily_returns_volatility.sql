-- Volatility of daily close-to-close returns per symbol.
WITH bars AS ({ohlc_daily}),
r AS (SELECT symbol, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r FROM bars)
SELECT symbol, count(r) AS returns, stddev_pop(r) AS volatility FROM r GROUP BY symbol
