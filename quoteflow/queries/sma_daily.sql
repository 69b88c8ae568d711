-- SMA 20/50/200 of daily closes.
WITH panel AS ({indicator_panel})
SELECT symbol, trade_date, close, sma_20d, sma_50d, sma_200d FROM panel
