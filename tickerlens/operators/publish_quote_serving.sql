SELECT ticker, count_trading_days, sum_day_open, max_day_high, min_day_low, sum_day_close, sum_day_change,
       CAST(sum_day_volume AS DOUBLE) AS sum_day_volume
FROM {{quotes_weekly}} AS w
