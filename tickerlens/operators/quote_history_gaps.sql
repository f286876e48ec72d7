-- Longest runs of market days without a bar, per tracked ticker, over the 60 months ending 2025-03-03.
WITH bars AS (SELECT DISTINCT ticker, trading_day FROM quotes
              WHERE ticker IS NOT NULL AND received IS NOT NULL
                AND trading_day BETWEEN DATE '2020-03-03' AND DATE '2025-03-03'),
days AS (SELECT trading_day, row_number() OVER (ORDER BY trading_day) AS day_no
         FROM (SELECT DISTINCT trading_day FROM bars) AS d),
missing AS (SELECT t.ticker, d.trading_day, d.day_no
            FROM (SELECT DISTINCT ticker FROM tracked_tickers) AS t CROSS JOIN days AS d
            WHERE NOT EXISTS (SELECT 1 FROM bars AS b WHERE b.ticker = t.ticker AND b.trading_day = d.trading_day)),
runs AS (SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS run FROM missing)
SELECT ticker, min(trading_day) AS first_day, max(trading_day) AS last_day, count(*) AS missing_days
FROM runs GROUP BY ticker, run
