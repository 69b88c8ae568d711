-- Raw rows silver does not keep, with the reason.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, t
    ORDER BY fetched_at DESC NULLS LAST, c DESC NULLS LAST, d DESC NULLS LAST, dp DESC NULLS LAST,
             h DESC NULLS LAST, l DESC NULLS LAST, o DESC NULLS LAST, pc DESC NULLS LAST) AS rn,
    coalesce(c > 0 AND NOT isnan(c), false) AND coalesce(pc > 0 AND NOT isnan(pc), false)
      AND coalesce(o > 0 AND NOT isnan(o), false)
      AND coalesce(h >= l AND NOT isnan(h) AND NOT isnan(l), false) AS ok
  FROM raw_quotes
  WHERE symbol IS NOT NULL AND t IS NOT NULL
)
SELECT c, d, dp, h, l, o, pc, t, symbol, fetched_at, 'null_key' AS reason
FROM raw_quotes WHERE symbol IS NULL OR t IS NULL
UNION ALL
SELECT c, d, dp, h, l, o, pc, t, symbol, fetched_at,
       CASE WHEN rn = 1 THEN 'invalid' ELSE 'superseded' END AS reason
FROM ranked WHERE rn > 1 OR NOT ok
