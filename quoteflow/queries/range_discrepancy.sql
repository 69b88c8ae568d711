-- Days whose tick range differs from the vendor's range.
WITH o AS ({ohlc_daily}), c AS ({candlestick})
SELECT o.symbol, o.trade_date, o.high AS tick_high, c.candle_high AS vendor_high,
       o.low AS tick_low, c.candle_low AS vendor_low
FROM o JOIN c ON o.symbol = c.symbol AND o.trade_date = c.candle_time
WHERE o.high <> c.candle_high OR o.low <> c.candle_low
