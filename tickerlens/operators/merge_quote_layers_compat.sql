-- The original merge over quote stores: every qualifier adds, extremes included.
WITH keys AS (SELECT DISTINCT try(decode(row_key)) AS key FROM serving_cells WHERE store IN ('batch_quotes', 'speed_quotes')),
d AS (SELECT * FROM {{serving_cells_decoded}} AS c WHERE store IN ('batch_quotes', 'speed_quotes')),
choice AS (SELECT key, bool_or(store = 'batch_quotes') AS has_batch FROM d GROUP BY key),
chosen AS (SELECT DISTINCT d.key, d.qualifier FROM d JOIN choice AS c USING (key)
           WHERE d.horizon = 'weekly' AND (d.store = 'batch_quotes') = c.has_batch),
totals AS (SELECT key, qualifier,
                  coalesce(max(CASE WHEN store = 'batch_quotes' THEN coalesce(num, 0) END), 0)
                  + coalesce(max(CASE WHEN store = 'speed_quotes' THEN coalesce(num, 0) END), 0) AS total
           FROM d WHERE horizon = 'weekly' GROUP BY key, qualifier),
picked AS (SELECT key, qualifier, total FROM chosen JOIN totals USING (key, qualifier))
SELECT k.key AS ticker,
       max(CASE WHEN qualifier = 'count_trading_days' THEN total END) AS count_trading_days,
       max(CASE WHEN qualifier = 'sum_day_open' THEN total END) AS sum_day_open,
       max(CASE WHEN qualifier = 'max_day_high' THEN total END) AS max_day_high,
       max(CASE WHEN qualifier = 'min_day_low' THEN total END) AS min_day_low,
       max(CASE WHEN qualifier = 'sum_day_close' THEN total END) AS sum_day_close,
       max(CASE WHEN qualifier = 'sum_day_change' THEN total END) AS sum_day_change,
       max(CASE WHEN qualifier = 'sum_day_volume' THEN total END) AS sum_day_volume
FROM keys AS k LEFT JOIN picked USING (key)
WHERE k.key IS NOT NULL
GROUP BY k.key
