-- Latest-day mean price and all-time population volatility per symbol.
WITH silver AS ({silver_quotes}),
prices AS (SELECT symbol, CAST(market_time_us AS DATE) AS d, current_price AS p FROM silver WHERE current_price IS NOT NULL),
latest AS (SELECT max(d) AS max_day FROM prices),
day_avg AS (SELECT symbol, avg(p) AS avg_price FROM prices JOIN latest ON d = max_day GROUP BY symbol),
vol AS (SELECT symbol, stddev_pop(p) AS v, avg(p) AS m FROM prices GROUP BY symbol)
SELECT symbol, avg_price AS avg_price, v AS volatility,
       CASE WHEN m = 0 THEN NULL ELSE v / m END AS relative_volatility
FROM day_avg JOIN vol USING (symbol)
