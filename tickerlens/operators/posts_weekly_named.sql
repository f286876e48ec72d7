-- Weekly engagement with the directory's screen name.
SELECT w.user_id, d.screen_name, w.count_tweets, w.sum_retweets, w.sum_favorited
FROM {{posts_weekly}} AS w LEFT JOIN user_directory AS d ON d.user_id = w.user_id
