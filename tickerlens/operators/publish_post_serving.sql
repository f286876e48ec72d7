SELECT w.user_id, w.count_tweets, w.sum_retweets, w.sum_favorited, s.sum_sentiment
FROM {{posts_weekly}} AS w LEFT JOIN {{weekly_sentiment}} AS s ON s.user_id = w.user_id
