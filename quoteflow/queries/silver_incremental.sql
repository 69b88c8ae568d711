-- Silver after two runs: run 1 over rows fetched before 2024-01-01 UTC,
-- run 2 over every raw row whose key run 1 did not store.
WITH run1_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, t
    ORDER BY fetched_at DESC NULLS LAST, c DESC NULLS LAST, d DESC NULLS LAST, dp DESC NULLS LAST,
             h DESC NULLS LAST, l DESC NULLS LAST, o DESC NULLS LAST, pc DESC NULLS LAST) AS rn
  FROM raw_quotes WHERE symbol IS NOT NULL AND t IS NOT NULL AND fetched_at < 1704067200
),
run1 AS (
  SELECT * FROM run1_ranked
  WHERE rn = 1 AND coalesce(c > 0 AND NOT isnan(c), false) AND coalesce(pc > 0 AND NOT isnan(pc), false)
    AND coalesce(o > 0 AND NOT isnan(o), false) AND coalesce(h >= l AND NOT isnan(h) AND NOT isnan(l), false)
),
run2_ranked AS (
  SELECT r.*, row_number() OVER (
    PARTITION BY r.symbol, r.t
    ORDER BY r.fetched_at DESC NULLS LAST, r.c DESC NULLS LAST, r.d DESC NULLS LAST, r.dp DESC NULLS LAST,
             r.h DESC NULLS LAST, r.l DESC NULLS LAST, r.o DESC NULLS LAST, r.pc DESC NULLS LAST) AS rn
  FROM raw_quotes r
  WHERE r.symbol IS NOT NULL AND r.t IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM run1 k WHERE k.symbol = r.symbol AND k.t = r.t)
),
run2 AS (
  SELECT * FROM run2_ranked
  WHERE rn = 1 AND coalesce(c > 0 AND NOT isnan(c), false) AND coalesce(pc > 0 AND NOT isnan(pc), false)
    AND coalesce(o > 0 AND NOT isnan(o), false) AND coalesce(h >= l AND NOT isnan(h) AND NOT isnan(l), false)
),
kept AS (SELECT *, 1 AS run FROM run1 UNION ALL SELECT *, 2 AS run FROM run2)
SELECT symbol, c AS current_price, d AS change_amount, dp AS change_percent, h AS day_high,
       l AS day_low, o AS day_open, pc AS prev_close, t AS market_timestamp_raw,
       make_timestamp(t * 1000000) AS market_time_utc,
       timezone('America/New_York', to_timestamp(t)) AS market_time_us,
       make_timestamp(fetched_at * 1000000) AS fetched_at
FROM kept
