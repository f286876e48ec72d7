-- Backfill entries with a valid day within the 60 calendar months before the payload's UTC arrival day.
WITH entries AS (
  SELECT ticker, landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS arrived, unnest(days) AS e FROM quote_histories),
bars AS (
  SELECT ticker, CASE WHEN regexp_full_match(e.day, '\d{4}-\d{2}-\d{2}')
                      THEN CAST(try_strptime(e.day, '%Y-%m-%d') AS DATE) END AS trading_day,
         e.open AS day_open, e.high AS day_high, e.low AS day_low, e.close AS day_close, e.volume AS day_volume,
         epoch_us(landed_at) / 1000000.0 AS received, arrived
  FROM entries)
SELECT ticker, trading_day, day_open, day_high, day_low, day_close, day_volume, received
FROM bars WHERE trading_day BETWEEN CAST(arrived - INTERVAL 60 MONTH AS DATE) AND arrived
