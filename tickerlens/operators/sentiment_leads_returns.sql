-- Per ticker, the fit of a bar's return on the mean score of the posts since its previous bar.
WITH posts_scored AS {{posts_with_sentiment}},
bars AS {{normalize_quotes}},
spans AS (SELECT ticker, trading_day, lag(trading_day) OVER (PARTITION BY ticker ORDER BY trading_day) AS previous
          FROM (SELECT DISTINCT ticker, trading_day FROM bars) AS b),
per_day AS (SELECT tweet_date, count(*) AS posts, sum(sentiment) AS total FROM posts_scored GROUP BY tweet_date),
moods AS (SELECT s.ticker, s.trading_day, sum(p.posts) AS posts, round(sum(p.total) / sum(p.posts), 12) AS mood
          FROM spans AS s JOIN per_day AS p ON p.tweet_date >= s.previous AND p.tweet_date < s.trading_day
          GROUP BY s.ticker, s.trading_day),
judged AS (SELECT b.ticker, b.day_change, m.posts, m.mood FROM bars AS b JOIN moods AS m USING (ticker, trading_day)
           WHERE b.day_change IS NOT NULL)
SELECT ticker, count(*) AS days, CAST(sum(posts) AS BIGINT) AS posts,
       CASE WHEN min(mood) < max(mood) THEN regr_slope(day_change, mood) END AS slope,
       CASE WHEN min(mood) < max(mood) THEN regr_intercept(day_change, mood) END AS intercept,
       CASE WHEN min(mood) < max(mood) THEN regr_r2(day_change, mood) END AS r2
FROM judged GROUP BY ticker
