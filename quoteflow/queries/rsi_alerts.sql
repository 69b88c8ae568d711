-- Bars on which a symbol's RSI enters the overbought or oversold zone.
WITH panel AS ({indicator_panel}),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM panel),
z AS (
  SELECT *, CASE WHEN n < 15 THEN NULL WHEN round(rsi_14, 6) > 70 THEN 'overbought'
                 WHEN round(rsi_14, 6) < 30 THEN 'oversold' END AS alert
  FROM n
),
b AS (SELECT *, lag(alert) OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM z)
SELECT symbol, trade_date, alert, close, rsi_14 FROM b
WHERE alert IS NOT NULL AND alert IS DISTINCT FROM before
