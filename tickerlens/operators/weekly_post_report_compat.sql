-- Display of the original merge: every figure truncated with separators; mean over the merged count.
SELECT m.user_id, d.screen_name AS username,
       coalesce(format('{:,}', CAST(trunc(m.count_tweets) AS BIGINT)), 'N/A') AS count_tweets,
       coalesce(format('{:,}', CAST(trunc(m.sum_retweets) AS BIGINT)), 'N/A') AS sum_retweets,
       coalesce(format('{:,}', CAST(trunc(m.sum_favorited) AS BIGINT)), 'N/A') AS sum_favorited,
       coalesce(format('{:,}', CAST(trunc(m.sum_sentiment) AS BIGINT)), 'N/A') AS sum_sentiment,
       coalesce(printf('%.3f', CAST(printf('%.3f', m.sum_sentiment / nullif(m.count_tweets, 0)) AS DOUBLE)), 'N/A') AS sentiment
FROM {{merge_post_layers_compat}} AS m LEFT JOIN user_directory AS d ON d.user_id = m.user_id
