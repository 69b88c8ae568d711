-- Raw polls and clean ticks per symbol and New York date.
WITH silver AS ({silver_quotes}),
p AS (SELECT symbol, CAST(timezone('America/New_York', to_timestamp(t)) AS DATE) AS trade_date, count(*) AS polls
      FROM raw_quotes WHERE symbol IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
k AS (SELECT symbol, CAST(market_time_us AS DATE) AS trade_date, count(*) AS ticks FROM silver GROUP BY ALL)
SELECT p.symbol, p.trade_date, p.polls, coalesce(k.ticks, 0) AS ticks
FROM p LEFT JOIN k USING (symbol, trade_date)
