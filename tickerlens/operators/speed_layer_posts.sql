-- speed_posts over the polls of tracked authors only.
WITH statuses AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, id_str, "user".id_str AS user_id,
         max(retweet_count) AS retweets, max(favorite_count) AS favorited
  FROM status_polls
  WHERE created_at >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-04 00:00:00+00'
    AND "user".id_str IN (SELECT user_id FROM tracked_users)
  GROUP BY 1, 2, 3)
SELECT user_id, DATE '2025-03-03' AS min_date, DATE '2025-03-03' AS max_date, count(*) AS count_tweets,
       CAST(sum(retweets) AS BIGINT) AS sum_retweets, CAST(sum(favorited) AS BIGINT) AS sum_favorited
FROM statuses GROUP BY user_id
