-- ATR 14 per symbol and day.
WITH panel AS ({indicator_panel})
SELECT symbol, trade_date, atr_14 FROM panel
