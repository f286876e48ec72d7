-- Weekly batch rows plus speed rows covering exactly 2025-03-03.
WITH rows AS {{read_serving_cells}},
b AS (SELECT * FROM rows WHERE store = 'batch_posts' AND horizon = 'weekly'),
s AS (SELECT * FROM rows WHERE store = 'speed_posts' AND horizon = 'weekly'
      AND min_date = DATE '2025-03-03' AND max_date = DATE '2025-03-03')
SELECT coalesce(b.key, s.key) AS user_id,
       CASE WHEN b.count_tweets IS NULL AND s.count_tweets IS NULL THEN NULL
            ELSE coalesce(b.count_tweets, 0) + coalesce(s.count_tweets, 0) END AS count_tweets,
       CASE WHEN b.sum_retweets IS NULL AND s.sum_retweets IS NULL THEN NULL
            ELSE coalesce(b.sum_retweets, 0) + coalesce(s.sum_retweets, 0) END AS sum_retweets,
       CASE WHEN b.sum_favorited IS NULL AND s.sum_favorited IS NULL THEN NULL
            ELSE coalesce(b.sum_favorited, 0) + coalesce(s.sum_favorited, 0) END AS sum_favorited,
       b.sum_sentiment
FROM b FULL OUTER JOIN s ON b.key = s.key
