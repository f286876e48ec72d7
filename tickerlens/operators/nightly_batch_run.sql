-- Weekly serving rows of authors and tickers over the masters with both topics' accepted messages added.
WITH all_posts AS (
  SELECT created_at, tweet_date, tweet_id, text, retweets, favorited, user_id FROM posts
  UNION ALL SELECT * FROM {{ingest_posts}} AS p),
all_quotes AS (
  SELECT ticker, trading_day, day_open, day_high, day_low, day_close, day_volume, received FROM quotes
  UNION ALL SELECT * FROM {{ingest_quotes}} AS q),
authors AS (WITH posts AS (SELECT * FROM all_posts) SELECT * FROM {{publish_post_serving}} AS b),
tickers AS (WITH quotes AS (SELECT * FROM all_quotes) SELECT * FROM {{publish_quote_serving}} AS b)
SELECT 'batch_posts' AS store, user_id AS key, count_tweets, sum_retweets, sum_favorited, sum_sentiment,
       NULL AS count_trading_days, NULL AS sum_day_open, NULL AS max_day_high, NULL AS min_day_low,
       NULL AS sum_day_close, NULL AS sum_day_change, NULL AS sum_day_volume
FROM authors
UNION ALL
SELECT 'batch_quotes', ticker, NULL, NULL, NULL, NULL, count_trading_days, sum_day_open, max_day_high, min_day_low,
       sum_day_close, sum_day_change, sum_day_volume
FROM tickers
