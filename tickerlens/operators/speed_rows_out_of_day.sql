-- Stored speed post rows that do not cover exactly 2025-03-03.
SELECT key AS user_id, pending, min_date, max_date, count_tweets, sum_retweets, sum_favorited
FROM {{read_serving_cells}} AS r
WHERE store = 'speed_posts' AND horizon = 'weekly'
  AND (min_date IS DISTINCT FROM DATE '2025-03-03' OR max_date IS DISTINCT FROM DATE '2025-03-03')
