-- Weekly batch rows plus all speed rows: sums add, larger high, smaller low; the speed change becomes a fraction.
WITH rows AS {{read_serving_cells}},
b AS (SELECT * FROM rows WHERE store = 'batch_quotes' AND horizon = 'weekly'),
s AS (SELECT * REPLACE (sum_day_change / nullif(sum_day_open, 0) AS sum_day_change) FROM rows
      WHERE store = 'speed_quotes' AND horizon = 'weekly')
SELECT coalesce(b.key, s.key) AS ticker,
       CASE WHEN b.count_trading_days IS NULL AND s.count_trading_days IS NULL THEN NULL
            ELSE coalesce(b.count_trading_days, 0) + coalesce(s.count_trading_days, 0) END AS count_trading_days,
       CASE WHEN b.sum_day_open IS NULL AND s.sum_day_open IS NULL THEN NULL
            ELSE coalesce(b.sum_day_open, 0) + coalesce(s.sum_day_open, 0) END AS sum_day_open,
       CASE WHEN b.max_day_high IS NULL THEN s.max_day_high WHEN s.max_day_high IS NULL THEN b.max_day_high
            ELSE greatest(b.max_day_high, s.max_day_high) END AS max_day_high,
       CASE WHEN b.min_day_low IS NULL THEN s.min_day_low WHEN s.min_day_low IS NULL THEN b.min_day_low
            ELSE least(b.min_day_low, s.min_day_low) END AS min_day_low,
       CASE WHEN b.sum_day_close IS NULL AND s.sum_day_close IS NULL THEN NULL
            ELSE coalesce(b.sum_day_close, 0) + coalesce(s.sum_day_close, 0) END AS sum_day_close,
       CASE WHEN b.sum_day_change IS NULL AND s.sum_day_change IS NULL THEN NULL
            ELSE coalesce(b.sum_day_change, 0) + coalesce(s.sum_day_change, 0) END AS sum_day_change,
       CASE WHEN b.sum_day_volume IS NULL AND s.sum_day_volume IS NULL THEN NULL
            ELSE coalesce(b.sum_day_volume, 0) + coalesce(s.sum_day_volume, 0) END AS sum_day_volume
FROM b FULL OUTER JOIN s ON b.key = s.key
