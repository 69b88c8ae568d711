-- Per allow-list row: tracked flag, bars and dates, load cursor.
WITH bars AS ({ohlc_daily}),
b AS (SELECT symbol, count(*) AS bars, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
      FROM bars GROUP BY symbol)
SELECT t.symbol, t.tracked, coalesce(b.bars, 0) AS bars, b.first_trade_date, b.last_trade_date, c.last_ts
FROM tracked_symbols t LEFT JOIN b USING (symbol) LEFT JOIN load_cursors c USING (symbol)
