-- The serving store once the week's batch results have replaced the cells of both batch stores.
SELECT * FROM {{read_serving_cells}} AS r WHERE store NOT IN ('batch_posts', 'batch_quotes')
UNION ALL BY NAME
SELECT 'batch_posts' AS store, user_id AS key, 'weekly' AS horizon, false AS pending, CAST(count_tweets AS DOUBLE) AS count_tweets,
       CAST(sum_retweets AS DOUBLE) AS sum_retweets, CAST(sum_favorited AS DOUBLE) AS sum_favorited, sum_sentiment
FROM {{publish_post_serving}} AS p WHERE user_id IS NOT NULL
UNION ALL BY NAME
SELECT 'batch_quotes' AS store, ticker AS key, 'weekly' AS horizon, false AS pending, CAST(count_trading_days AS DOUBLE) AS count_trading_days,
       CASE WHEN isfinite(sum_day_open) THEN sum_day_open END AS sum_day_open, CASE WHEN isfinite(max_day_high) THEN max_day_high END AS max_day_high,
       CASE WHEN isfinite(min_day_low) THEN min_day_low END AS min_day_low, CASE WHEN isfinite(sum_day_close) THEN sum_day_close END AS sum_day_close,
       CASE WHEN isfinite(sum_day_change) THEN sum_day_change END AS sum_day_change, sum_day_volume
FROM {{publish_quote_serving}} AS q
