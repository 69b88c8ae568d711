-- Value of 1 held only while the 50-bar average is above the 200-bar average.
WITH sma AS ({sma_daily}),
n AS (
  SELECT *, row_number() OVER w AS n, lead(close) OVER w / close AS growth
  FROM sma WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
steps AS (
  SELECT symbol, n, growth, sma_50d - sma_200d > 1e-7 AS held
  FROM n WHERE n >= 200 AND growth IS NOT NULL
),
runs AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER w, false) AS bought,
         product(CASE WHEN held THEN growth ELSE 1 END) OVER w AS value
  FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY n)
),
peaks AS (SELECT *, greatest(1, max(value) OVER (PARTITION BY symbol ORDER BY n)) AS peak FROM runs)
SELECT symbol, count(*) AS steps, count(*) FILTER (held) AS held_steps, count(*) FILTER (bought) AS trades,
       product(CASE WHEN held THEN growth ELSE 1 END) AS strategy_value, product(growth) AS hold_value,
       min(value / peak) AS low_to_peak
FROM peaks GROUP BY symbol
