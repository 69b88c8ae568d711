-- Per symbol and New York date: clean ticks, stale ticks (fetched over 15 minutes late) and fetch lag.
WITH silver AS ({silver_quotes}),
l AS (SELECT symbol, CAST(market_time_us AS DATE) AS trade_date,
             CAST(epoch(fetched_at) AS BIGINT) - market_timestamp_raw AS lag FROM silver)
SELECT symbol, trade_date, count(*) AS ticks, count(*) FILTER (WHERE lag > 900) AS stale_ticks,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM l GROUP BY symbol, trade_date
