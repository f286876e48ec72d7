-- The ten ordered deletion passes over every post row.
SELECT tweet_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
    '\n', '', 'g'),
    'rt\s+', '', 'g'),
    '\s+@\w+', '', 'g'),
    '@\w+', '', 'g'),
    '\s+#\w+', '', 'g'),
    '#\w+', '', 'g'),
    '(?:https?|http?)://[\w/%.-]+', '', 'g'),
    '(?:https?|http?)://[\w/%.-]+\s+', '', 'g'),
    '(?:https?|http?)//[\w/%.-]+\s+', '', 'g'),
    '(?:https?|http?)//[\w/%.-]+', '', 'g') AS cleaned
FROM posts
