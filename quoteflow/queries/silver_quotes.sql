-- Silver in one full run: newest fetch per (symbol, t), then validated.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, t
    ORDER BY fetched_at DESC NULLS LAST, c DESC NULLS LAST, d DESC NULLS LAST, dp DESC NULLS LAST,
             h DESC NULLS LAST, l DESC NULLS LAST, o DESC NULLS LAST, pc DESC NULLS LAST) AS rn
  FROM raw_quotes
  WHERE symbol IS NOT NULL AND t IS NOT NULL
)
SELECT symbol, c AS current_price, d AS change_amount, dp AS change_percent, h AS day_high,
       l AS day_low, o AS day_open, pc AS prev_close, t AS market_timestamp_raw,
       make_timestamp(t * 1000000) AS market_time_utc,
       timezone('America/New_York', to_timestamp(t)) AS market_time_us,
       make_timestamp(fetched_at * 1000000) AS fetched_at
FROM ranked
WHERE rn = 1
  AND coalesce(c > 0 AND NOT isnan(c), false) AND coalesce(pc > 0 AND NOT isnan(pc), false)
  AND coalesce(o > 0 AND NOT isnan(o), false)
  AND coalesce(h >= l AND NOT isnan(h) AND NOT isnan(l), false)
