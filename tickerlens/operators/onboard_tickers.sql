-- Newly accepted tickers with the extent of their backfilled history.
SELECT a.id, a.ticker, count(DISTINCT h.trading_day) AS trading_days, min(h.trading_day) AS first_day,
       max(h.trading_day) AS last_day
FROM {{track_tickers}} AS a LEFT JOIN {{backfill_quote_history}} AS h ON h.ticker = a.ticker
GROUP BY a.id, a.ticker
