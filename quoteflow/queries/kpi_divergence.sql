-- Symbols whose newest-fetch and newest-market-time rows differ.
WITH silver AS ({silver_quotes}),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC NULLS LAST, market_timestamp_raw DESC) AS rn FROM silver),
l AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY market_time_utc DESC) AS rn FROM silver)
SELECT s.symbol, s.market_time_us AS snapshot_market_time, s.fetched_at AS snapshot_as_of,
       l.market_time_us AS latest_market_time, l.fetched_at AS latest_as_of
FROM s JOIN l ON s.symbol = l.symbol AND s.rn = 1 AND l.rn = 1
WHERE s.market_time_utc <> l.market_time_utc
