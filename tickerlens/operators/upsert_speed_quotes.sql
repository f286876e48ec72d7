-- Stored speed quote rows updated by the newest live quotes; updated keys stop being pending.
WITH cur AS (SELECT * FROM {{read_serving_cells}} AS r WHERE store = 'speed_quotes' AND horizon = 'weekly'),
upd AS {{speed_quotes}}
SELECT coalesce(u.ticker, c.key) AS ticker,
       CASE WHEN u.ticker IS NOT NULL THEN false ELSE c.pending END AS pending,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(CAST(u.count_trading_days AS DOUBLE), c.count_trading_days) ELSE c.count_trading_days END AS count_trading_days,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(u.sum_day_open, c.sum_day_open) ELSE c.sum_day_open END AS sum_day_open,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(u.max_day_high, c.max_day_high) ELSE c.max_day_high END AS max_day_high,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(u.min_day_low, c.min_day_low) ELSE c.min_day_low END AS min_day_low,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(u.sum_day_close, c.sum_day_close) ELSE c.sum_day_close END AS sum_day_close,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(u.sum_day_change, c.sum_day_change) ELSE c.sum_day_change END AS sum_day_change,
       CASE WHEN u.ticker IS NOT NULL THEN coalesce(u.sum_day_volume, c.sum_day_volume) ELSE c.sum_day_volume END AS sum_day_volume
FROM cur AS c FULL OUTER JOIN upd AS u ON u.ticker = c.key
