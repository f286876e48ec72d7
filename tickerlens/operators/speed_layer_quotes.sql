-- speed_quotes over the live quotes of tracked tickers only.
WITH ranked AS (
  SELECT lower(symbol) AS ticker, *, row_number() OVER (PARTITION BY lower(symbol) ORDER BY landed_at DESC) AS r
  FROM live_quotes
  WHERE closeTime IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
    AND lower(symbol) IN (SELECT ticker FROM tracked_tickers))
SELECT ticker, DATE '1970-01-01' + CAST(floor(closeTime / 86400000) AS INTEGER) AS trading_day,
       epoch_us(landed_at) / 1000000.0 AS received, CAST(1 AS BIGINT) AS count_trading_days,
       open AS sum_day_open, high AS max_day_high, low AS min_day_low, close AS sum_day_close,
       CASE WHEN open <> 0 THEN (close - open) / open END AS sum_day_change,
       CAST(latestVolume AS DOUBLE) AS sum_day_volume
FROM ranked WHERE r = 1
