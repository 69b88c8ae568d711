-- Each distinct market second as UTC instant, New York wall clock and date.
SELECT t, make_timestamp(t * 1000000) AS market_time_utc,
       timezone('America/New_York', to_timestamp(t)) AS market_time_us,
       CAST(timezone('America/New_York', to_timestamp(t)) AS DATE) AS trade_date
FROM (SELECT DISTINCT t FROM raw_quotes WHERE t IS NOT NULL)
