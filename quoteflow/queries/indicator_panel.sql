-- Bars with SMA 20/50/200, RSI 14 (simple means) and ATR 14 (first bar NULL).
WITH bars AS ({ohlc_daily}),
d AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS p FROM bars
),
g AS (
  SELECT *,
    CASE WHEN close - p > 0 THEN close - p ELSE 0 END AS gain,
    CASE WHEN close - p < 0 THEN p - close ELSE 0 END AS loss,
    CASE WHEN p IS NULL THEN NULL ELSE greatest(high - low, abs(high - p), abs(low - p)) END AS tr
  FROM d
),
w AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
    avg(gain) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
    avg(loss) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al,
    avg(tr) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr
  FROM g
)
SELECT symbol, trade_date, open, high, low, close,
       s20 AS sma_20d, s50 AS sma_50d, s200 AS sma_200d,
       CASE WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END AS rsi_14,
       atr AS atr_14
FROM w
