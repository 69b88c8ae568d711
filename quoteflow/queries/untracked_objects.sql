-- Listed objects per untracked symbol prefix.
WITH keys AS (SELECT DISTINCT object_key, split_part(object_key, '/', 1) AS symbol FROM landing_writes)
SELECT k.symbol, count(*) AS objects, bool_or(l.symbol IS NOT NULL) AS listed
FROM keys k
LEFT JOIN (SELECT DISTINCT symbol FROM tracked_symbols) l USING (symbol)
WHERE k.symbol <> 'None' AND k.symbol NOT IN (SELECT symbol FROM tracked_symbols WHERE tracked)
GROUP BY k.symbol
