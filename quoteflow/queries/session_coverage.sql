-- Share of regular-session minutes with a clean tick, per symbol and trading date since its first.
WITH silver AS ({silver_quotes}),
ticks AS (
  SELECT symbol, CAST(market_time_us AS DATE) AS trade_date, date_trunc('minute', market_time_us) AS m
  FROM silver
  WHERE isodow(market_time_us) <= 5 AND CAST(market_time_us AS TIME) >= TIME '09:30:00'
    AND CAST(market_time_us AS TIME) < TIME '16:00:00'
),
firsts AS (SELECT symbol, min(trade_date) AS f FROM ticks GROUP BY symbol),
days AS (SELECT DISTINCT trade_date FROM ticks)
SELECT f.symbol, d.trade_date, count(DISTINCT t.m) AS covered_minutes, count(DISTINCT t.m) / 390 AS coverage
FROM firsts f JOIN days d ON d.trade_date >= f.f
LEFT JOIN ticks t ON t.symbol = f.symbol AND t.trade_date = d.trade_date
GROUP BY f.symbol, d.trade_date
