SELECT DISTINCT ticker FROM quotes WHERE ticker IS NOT NULL AND trading_day IS NOT NULL AND received IS NOT NULL
