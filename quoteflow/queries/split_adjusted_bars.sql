-- Bars divided by the ratios of all later share splits.
WITH bars AS ({ohlc_daily}),
ticks AS ({silver_quotes}),
restated AS (
  SELECT symbol, CAST(market_time_us AS DATE) AS trade_date,
         first(prev_close ORDER BY market_time_us, market_timestamp_raw) AS v
  FROM ticks GROUP BY ALL
),
pairs AS (
  SELECT *, lag(close) OVER w AS p, trade_date - lag(trade_date) OVER w AS days
  FROM bars JOIN restated USING (symbol, trade_date)
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
factors AS (
  SELECT *, CASE WHEN days <= 4 AND p / v >= 1.4 THEN round(p / v * 2) / 2
                 WHEN days <= 4 AND v / p >= 1.4 THEN 1 / (round(v / p * 2) / 2)
                 ELSE 1.0::DOUBLE END AS split_factor
  FROM pairs
),
later AS (
  SELECT *, coalesce(product(split_factor) OVER (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS q
  FROM factors
)
SELECT symbol, trade_date, open / q AS open, high / q AS high, low / q AS low, close / q AS close, split_factor FROM later
