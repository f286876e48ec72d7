-- Each author's latest poll without a NULL counter, summarised whole.
WITH polls AS (
  SELECT "user".id_str AS user_id, poll_ts, count(*) AS n, count(retweet_count) AS n_rt,
         count(favorite_count) AS n_fav, min(created_at) AS first_at, max(created_at) AS last_at,
         sum(retweet_count) AS rt, sum(favorite_count) AS fav
  FROM status_polls GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY poll_ts DESC) AS r
           FROM polls WHERE n_rt = n AND n_fav = n)
SELECT user_id, CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS min_date, CAST(last_at AT TIME ZONE 'UTC' AS DATE) AS max_date,
       n AS count_tweets, CAST(rt AS BIGINT) AS sum_retweets, CAST(fav AS BIGINT) AS sum_favorited
FROM ranked WHERE r = 1
