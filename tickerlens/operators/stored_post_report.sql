-- Display of the stored post layers; the mean divides by the posts of the batch row.
SELECT m.user_id, d.screen_name AS username,
       coalesce(format('{:,}', CAST(trunc(m.count_tweets) AS BIGINT)), 'N/A') AS count_tweets,
       coalesce(format('{:,}', CAST(trunc(m.sum_retweets) AS BIGINT)), 'N/A') AS sum_retweets,
       coalesce(format('{:,}', CAST(trunc(m.sum_favorited) AS BIGINT)), 'N/A') AS sum_favorited,
       coalesce(printf('%.3f', m.sum_sentiment), 'N/A') AS sum_sentiment,
       coalesce(printf('%.3f', CAST(printf('%.3f', m.sum_sentiment / nullif(b.count_tweets, 0)) AS DOUBLE)), 'N/A') AS sentiment
FROM {{merge_post_layers}} AS m
LEFT JOIN {{read_serving_cells}} AS b ON b.store = 'batch_posts' AND b.horizon = 'weekly' AND b.key = m.user_id
LEFT JOIN user_directory AS d ON d.user_id = m.user_id
