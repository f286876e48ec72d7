SELECT n.user_id, n.tweet_id, p.sentiment, n.tweet_date
FROM {{normalize_posts}} AS n JOIN {{post_sentiment}} AS p ON p.tweet_id = n.tweet_id
WHERE n.tweet_id IS NOT NULL
