-- Last week's batch rows plus today's deduplicated polls; mean sentiment over the batch count.
WITH b AS {{publish_post_serving}},
s AS {{speed_posts}},
m AS (
  SELECT coalesce(b.user_id, s.user_id) AS user_id,
         CASE WHEN b.count_tweets IS NULL AND s.count_tweets IS NULL THEN NULL
              ELSE coalesce(b.count_tweets, 0) + coalesce(s.count_tweets, 0) END AS count_tweets,
         CASE WHEN b.sum_retweets IS NULL AND s.sum_retweets IS NULL THEN NULL
              ELSE coalesce(b.sum_retweets, 0) + coalesce(s.sum_retweets, 0) END AS sum_retweets,
         CASE WHEN b.sum_favorited IS NULL AND s.sum_favorited IS NULL THEN NULL
              ELSE coalesce(b.sum_favorited, 0) + coalesce(s.sum_favorited, 0) END AS sum_favorited,
         b.sum_sentiment, b.count_tweets AS batch_count
  FROM b FULL OUTER JOIN s ON b.user_id IS NOT DISTINCT FROM s.user_id)
SELECT m.user_id, d.screen_name AS username,
       coalesce(format('{:,}', CAST(m.count_tweets AS BIGINT)), 'N/A') AS count_tweets,
       coalesce(format('{:,}', CAST(m.sum_retweets AS BIGINT)), 'N/A') AS sum_retweets,
       coalesce(format('{:,}', CAST(m.sum_favorited AS BIGINT)), 'N/A') AS sum_favorited,
       coalesce(printf('%.3f', m.sum_sentiment), 'N/A') AS sum_sentiment,
       coalesce(printf('%.3f', CAST(printf('%.3f', m.sum_sentiment / nullif(m.batch_count, 0)) AS DOUBLE)), 'N/A') AS sentiment
FROM m LEFT JOIN user_directory AS d ON d.user_id = m.user_id
