-- Per symbol: raw rows, null keys, keys, superseded, invalid and kept rows.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, t
    ORDER BY fetched_at DESC NULLS LAST, c DESC NULLS LAST, d DESC NULLS LAST, dp DESC NULLS LAST,
             h DESC NULLS LAST, l DESC NULLS LAST, o DESC NULLS LAST, pc DESC NULLS LAST) AS rn,
    coalesce(c > 0 AND NOT isnan(c), false) AND coalesce(pc > 0 AND NOT isnan(pc), false)
      AND coalesce(o > 0 AND NOT isnan(o), false)
      AND coalesce(h >= l AND NOT isnan(h) AND NOT isnan(l), false) AS ok
  FROM raw_quotes WHERE symbol IS NOT NULL AND t IS NOT NULL
),
k AS (
  SELECT symbol, count(*) AS distinct_keys, sum(CASE WHEN NOT ok THEN 1 ELSE 0 END) AS invalid_keys,
         sum(CASE WHEN ok THEN 1 ELSE 0 END) AS silver_rows
  FROM ranked WHERE rn = 1 GROUP BY symbol
),
s AS (SELECT symbol, count(*) AS superseded_rows FROM ranked WHERE rn > 1 GROUP BY symbol),
r AS (SELECT symbol, count(*) AS raw_rows, count(*) FILTER (WHERE t IS NULL) AS null_key_rows
      FROM raw_quotes WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT r.symbol, r.raw_rows, r.null_key_rows, coalesce(k.distinct_keys, 0) AS distinct_keys,
       coalesce(s.superseded_rows, 0) AS superseded_rows, coalesce(k.invalid_keys, 0) AS invalid_keys,
       coalesce(k.silver_rows, 0) AS silver_rows
FROM r LEFT JOIN k USING (symbol) LEFT JOIN s USING (symbol)
