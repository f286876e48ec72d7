-- The default lexicon scorer: the longest sentence (first on a tie) of the cleaned text is classed
-- 2 + clamp(sum of word weights, -2, 2); classes map to -1 .. 1 and a missing class scores 0.
WITH cleaned AS {{clean_post_text}},
sentences AS (
  SELECT tweet_id,
         list_filter(list_transform(regexp_extract_all(coalesce(cleaned, ''), '[^.!?]+[.!?]*'), lambda s: trim(s)),
                     lambda s: length(s) > 0) AS ss
  FROM cleaned),
longest AS (
  SELECT tweet_id,
         CASE WHEN len(ss) > 0 THEN ss[list_position(list_transform(ss, lambda s: length(s)),
                                                     list_max(list_transform(ss, lambda s: length(s))))] END AS s
  FROM sentences),
classes AS (
  SELECT tweet_id,
         CASE WHEN s IS NOT NULL THEN 2 + greatest(-2, least(2, coalesce(list_sum(list_transform(
           regexp_extract_all(lower(s), '[a-z]+'), lambda t: coalesce(map_extract_value({{lexicon}}, t), 0))), 0))) END AS cls
  FROM longest)
SELECT tweet_id, coalesce((cls - 2) / 2.0, 0.0) AS sentiment FROM classes
