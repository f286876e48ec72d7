SELECT user_id, sum(sentiment) AS sum_sentiment
FROM {{posts_with_sentiment}} AS w
WHERE tweet_date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02'
GROUP BY user_id
