SELECT tweet_id, avg(sentiment) AS sentiment FROM {{score_posts}} AS s GROUP BY tweet_id
