-- Live quotes with a close time as quote records stamped with their arrival time.
SELECT lower(symbol) AS ticker, DATE '1970-01-01' + CAST(floor(closeTime / 86400000) AS INTEGER) AS trading_day,
       open AS day_open, high AS day_high, low AS day_low, close AS day_close, latestVolume AS day_volume,
       epoch_us(landed_at) / 1000000.0 AS received
FROM live_quotes WHERE closeTime IS NOT NULL
