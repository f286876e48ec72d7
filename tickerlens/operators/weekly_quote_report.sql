-- Last week's statistics plus today's newest live quote, averaged and formatted.
WITH b AS {{quotes_weekly}},
s AS (SELECT * FROM {{speed_quotes}} AS q WHERE trading_day = DATE '2025-03-03'),
m AS (
  SELECT coalesce(b.ticker, s.ticker) AS ticker,
         CASE WHEN b.count_trading_days IS NULL AND s.count_trading_days IS NULL THEN NULL
              ELSE coalesce(b.count_trading_days, 0) + coalesce(s.count_trading_days, 0) END AS n,
         CASE WHEN b.sum_day_open IS NULL AND s.sum_day_open IS NULL THEN NULL
              ELSE coalesce(b.sum_day_open, 0) + coalesce(s.sum_day_open, 0) END AS o,
         CASE WHEN b.sum_day_close IS NULL AND s.sum_day_close IS NULL THEN NULL
              ELSE coalesce(b.sum_day_close, 0) + coalesce(s.sum_day_close, 0) END AS c,
         CASE WHEN b.sum_day_change IS NULL AND s.sum_day_change IS NULL THEN NULL
              ELSE coalesce(b.sum_day_change, 0) + coalesce(s.sum_day_change, 0) END AS ch,
         CASE WHEN b.sum_day_volume IS NULL AND s.sum_day_volume IS NULL THEN NULL
              ELSE coalesce(b.sum_day_volume, 0) + coalesce(s.sum_day_volume, 0) END AS v,
         CASE WHEN b.max_day_high IS NULL THEN s.max_day_high WHEN s.max_day_high IS NULL THEN b.max_day_high
              ELSE greatest(b.max_day_high, s.max_day_high) END AS hi,
         CASE WHEN b.min_day_low IS NULL THEN s.min_day_low WHEN s.min_day_low IS NULL THEN b.min_day_low
              ELSE least(b.min_day_low, s.min_day_low) END AS lo
  FROM b FULL OUTER JOIN s ON b.ticker = s.ticker)
SELECT ticker,
       coalesce(printf('%.3f', CAST(printf('%.3f', ch / nullif(n, 0)) AS DOUBLE)), 'N/A') AS avg_day_change,
       coalesce(printf('%.2f', CAST(printf('%.3f', o / nullif(n, 0)) AS DOUBLE)), 'N/A') AS avg_day_open,
       coalesce(printf('%.2f', CAST(printf('%.3f', c / nullif(n, 0)) AS DOUBLE)), 'N/A') AS avg_day_close,
       coalesce(printf('%.2f', hi), 'N/A') AS max_day_high,
       coalesce(printf('%.2f', lo), 'N/A') AS min_day_low,
       coalesce(format('{:,}', CAST(trunc(CAST(printf('%.3f', v / nullif(n, 0)) AS DOUBLE)) AS BIGINT)), 'N/A') AS avg_day_volume
FROM m
