SELECT user_id, tweet_date, avg(sentiment) AS avg_sentiment FROM {{posts_with_sentiment}} AS w GROUP BY user_id, tweet_date
