-- Bars of the 60 calendar months ending 2025-03-03.
SELECT * FROM quotes WHERE trading_day BETWEEN DATE '2020-03-03' AND DATE '2025-03-03'
