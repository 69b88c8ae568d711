-- Symbols that rose and fell, and the extreme movers, per New York date.
WITH silver AS ({silver_quotes}),
last AS (
  SELECT CAST(market_time_us AS DATE) AS trade_date, symbol, change_amount AS a,
         CASE WHEN isnan(change_percent) THEN NULL ELSE change_percent END AS p
  FROM silver
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(market_time_us AS DATE)
                             ORDER BY market_time_us DESC, market_timestamp_raw DESC) = 1
)
SELECT trade_date, count(*) AS symbols, count(*) FILTER (WHERE a > 0 AND NOT isnan(a)) AS advancers,
       count(*) FILTER (WHERE a < 0) AS decliners, count(*) FILTER (WHERE a = 0) AS unchanged,
       first(symbol ORDER BY p DESC, symbol) FILTER (WHERE p IS NOT NULL) AS top_gainer, max(p) AS top_gain,
       first(symbol ORDER BY p, symbol) FILTER (WHERE p IS NOT NULL) AS top_loser, min(p) AS top_loss
FROM last GROUP BY trade_date
