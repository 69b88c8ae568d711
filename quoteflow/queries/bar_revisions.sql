-- Bars from quotes fetched by the end of their New York date, beside bars from all quotes.
WITH final AS ({ohlc_daily}),
in_time AS (
  SELECT * FROM raw_quotes
  WHERE CAST(timezone('America/New_York', to_timestamp(fetched_at)) AS DATE)
     <= CAST(timezone('America/New_York', to_timestamp(t)) AS DATE)
),
known AS (
  WITH raw_quotes AS (SELECT * FROM in_time)
  SELECT * FROM ({ohlc_daily})
)
SELECT symbol, trade_date, k.open AS known_open, k.high AS known_high, k.low AS known_low, k.close AS known_close,
       f.open AS final_open, f.high AS final_high, f.low AS final_low, f.close AS final_close,
       (k.open, k.high, k.low, k.close) IS DISTINCT FROM (f.open, f.high, f.low, f.close) AS revised
FROM known k FULL JOIN final f USING (symbol, trade_date)
