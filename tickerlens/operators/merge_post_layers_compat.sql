-- The original merge: qualifiers from the batch cells if any, else the speed cells;
-- each weekly qualifier is batch + speed with non-numeric values counting 0.
WITH keys AS (SELECT DISTINCT try(decode(row_key)) AS key FROM serving_cells WHERE store IN ('batch_posts', 'speed_posts')),
d AS (SELECT * FROM {{serving_cells_decoded}} AS c WHERE store IN ('batch_posts', 'speed_posts')),
choice AS (SELECT key, bool_or(store = 'batch_posts') AS has_batch FROM d GROUP BY key),
chosen AS (SELECT DISTINCT d.key, d.qualifier FROM d JOIN choice AS c USING (key)
           WHERE d.horizon = 'weekly' AND (d.store = 'batch_posts') = c.has_batch),
totals AS (SELECT key, qualifier,
                  coalesce(max(CASE WHEN store = 'batch_posts' THEN coalesce(num, 0) END), 0)
                  + coalesce(max(CASE WHEN store = 'speed_posts' THEN coalesce(num, 0) END), 0) AS total
           FROM d WHERE horizon = 'weekly' GROUP BY key, qualifier),
picked AS (SELECT key, qualifier, total FROM chosen JOIN totals USING (key, qualifier))
SELECT k.key AS user_id,
       max(CASE WHEN qualifier = 'count_tweets' THEN total END) AS count_tweets,
       max(CASE WHEN qualifier = 'sum_retweets' THEN total END) AS sum_retweets,
       max(CASE WHEN qualifier = 'sum_favorited' THEN total END) AS sum_favorited,
       max(CASE WHEN qualifier = 'sum_sentiment' THEN total END) AS sum_sentiment
FROM keys AS k LEFT JOIN picked USING (key)
WHERE k.key IS NOT NULL
GROUP BY k.key
