-- The cursor each tracked symbol is loaded against.
SELECT t.symbol, coalesce(c.last_ts, 0) AS last_ts, c.last_ts IS NOT NULL AS has_cursor
FROM (SELECT DISTINCT symbol FROM tracked_symbols WHERE tracked) t LEFT JOIN load_cursors c USING (symbol)
