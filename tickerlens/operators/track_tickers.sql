-- New tickers: lower-cased, non-empty, unseen; the earliest request per key; ids after the largest.
WITH req AS (SELECT request_id, requested_at, lower(name) AS k FROM track_requests WHERE kind = 'ticker'),
fresh AS (SELECT * FROM req WHERE k <> '' AND k NOT IN (SELECT ticker FROM tracked_tickers WHERE ticker IS NOT NULL)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY requested_at, request_id) AS r FROM fresh) AS f
           WHERE r = 1)
SELECT CAST((SELECT coalesce(max(id), 0) FROM tracked_tickers) + row_number() OVER (ORDER BY requested_at, request_id) AS BIGINT) AS id,
       k AS ticker, requested_at
FROM firsts
