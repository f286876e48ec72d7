-- Latest version(s) of each (ticker, trading_day), ties kept, with the intraday return.
SELECT ticker, trading_day, received, day_open, day_high, day_low, day_close,
       CASE WHEN day_open <> 0 THEN (day_close - day_open) / day_open END AS day_change, day_volume
FROM (SELECT *, rank() OVER (PARTITION BY ticker, trading_day ORDER BY received DESC) AS r
      FROM quotes WHERE ticker IS NOT NULL AND trading_day IS NOT NULL AND received IS NOT NULL) AS q
WHERE r = 1
