-- One row per (tweet_date, tweet_id, user_id), each counter maximised on its own.
SELECT tweet_date, tweet_id, max(retweets) AS retweets, max(favorited) AS favorited, user_id
FROM posts
GROUP BY tweet_date, tweet_id, user_id
