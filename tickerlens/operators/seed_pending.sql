-- Tracked keys with no decodable row key in a store they belong to.
WITH wanted AS (
  SELECT 'batch_posts' AS store, user_id AS row_key FROM tracked_users
  UNION SELECT 'speed_posts', user_id FROM tracked_users
  UNION SELECT 'batch_quotes', ticker FROM tracked_tickers
  UNION SELECT 'speed_quotes', ticker FROM tracked_tickers),
present AS (SELECT DISTINCT store, try(decode(row_key)) AS row_key FROM serving_cells)
SELECT w.store, w.row_key, true AS pending
FROM wanted AS w
WHERE w.row_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present AS p WHERE p.store = w.store AND p.row_key = w.row_key)
