-- One typed row per (store, key, horizon).
SELECT store, key, horizon, bool_or(value = 'computing') AS pending,
       max(CASE WHEN qualifier = 'count_tweets' THEN num END) AS count_tweets,
       max(CASE WHEN qualifier = 'sum_retweets' THEN num END) AS sum_retweets,
       max(CASE WHEN qualifier = 'sum_favorited' THEN num END) AS sum_favorited,
       max(CASE WHEN qualifier = 'sum_sentiment' THEN num END) AS sum_sentiment,
       max(CASE WHEN qualifier = 'min_date' THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END) AS min_date,
       max(CASE WHEN qualifier = 'max_date' THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END) AS max_date,
       max(CASE WHEN qualifier = 'count_trading_days' THEN num END) AS count_trading_days,
       max(CASE WHEN qualifier = 'sum_day_open' THEN num END) AS sum_day_open,
       max(CASE WHEN qualifier = 'max_day_high' THEN num END) AS max_day_high,
       max(CASE WHEN qualifier = 'min_day_low' THEN num END) AS min_day_low,
       max(CASE WHEN qualifier = 'sum_day_close' THEN num END) AS sum_day_close,
       max(CASE WHEN qualifier = 'sum_day_change' THEN num END) AS sum_day_change,
       max(CASE WHEN qualifier = 'sum_day_volume' THEN num END) AS sum_day_volume
FROM {{serving_cells_decoded}} AS d
GROUP BY store, key, horizon
