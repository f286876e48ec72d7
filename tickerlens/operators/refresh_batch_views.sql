-- Row counts of the eight stored batch views for 2025-03-03.
SELECT 'posts_normalized' AS view, count(*) AS rows FROM {{normalize_posts}} AS v
UNION ALL SELECT 'posts_alltime', count(*) FROM {{posts_alltime}} AS v
UNION ALL SELECT 'posts_weekly', count(*) FROM {{posts_weekly}} AS v
UNION ALL SELECT 'quotes_normalized', count(*) FROM {{normalize_quotes}} AS v
UNION ALL SELECT 'quotes_alltime', count(*) FROM {{quotes_alltime}} AS v
UNION ALL SELECT 'quotes_weekly', count(*) FROM {{quotes_weekly}} AS v
UNION ALL SELECT 'posts_sentiment', count(*) FROM {{score_posts}} AS v
UNION ALL SELECT 'posts_weekly_sentiment', count(*) FROM {{weekly_sentiment}} AS v
