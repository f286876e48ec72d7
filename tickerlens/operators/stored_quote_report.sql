-- Display of the stored quote layers: averages are sums over the merged day count.
SELECT ticker,
       coalesce(printf('%.3f', CAST(printf('%.3f', sum_day_change / nullif(count_trading_days, 0)) AS DOUBLE)), 'N/A') AS avg_day_change,
       coalesce(printf('%.2f', CAST(printf('%.3f', sum_day_open / nullif(count_trading_days, 0)) AS DOUBLE)), 'N/A') AS avg_day_open,
       coalesce(printf('%.2f', CAST(printf('%.3f', sum_day_close / nullif(count_trading_days, 0)) AS DOUBLE)), 'N/A') AS avg_day_close,
       coalesce(printf('%.2f', max_day_high), 'N/A') AS max_day_high,
       coalesce(printf('%.2f', min_day_low), 'N/A') AS min_day_low,
       coalesce(format('{:,}', CAST(trunc(CAST(printf('%.3f', sum_day_volume / nullif(count_trading_days, 0)) AS DOUBLE)) AS BIGINT)), 'N/A') AS avg_day_volume
FROM {{merge_quote_layers}} AS m
