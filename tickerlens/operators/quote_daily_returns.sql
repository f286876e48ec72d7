SELECT ticker, trading_day, day_open, day_high, day_low, day_close, day_volume, received,
       CASE WHEN day_open <> 0 THEN (day_close - day_open) / day_open END AS day_change
FROM quotes
