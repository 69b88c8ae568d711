-- The ten symbols whose daily returns correlate most with each symbol's own.
WITH bars AS ({ohlc_daily}),
r AS (
  SELECT symbol, trade_date, lag(trade_date) OVER w AS before, close / lag(close) OVER w - 1 AS r
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS shared_returns
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.before = b.before AND a.symbol <> b.symbol
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS peer_rank FROM pairs
)
SELECT symbol, peer_rank, peer, correlation, shared_returns FROM ranked WHERE peer_rank <= 10
