-- Each post row's longest sentence (first on a tie) and its class under the default scorer.
WITH cleaned AS {{clean_post_text}},
sentences AS (
  SELECT tweet_id,
         list_filter(list_transform(regexp_extract_all(coalesce(cleaned, ''), '[^.!?]+[.!?]*'), lambda s: trim(s)),
                     lambda s: length(s) > 0) AS ss
  FROM cleaned),
longest AS (
  SELECT tweet_id,
         CASE WHEN len(ss) > 0 THEN ss[list_position(list_transform(ss, lambda s: length(s)),
                                                     list_max(list_transform(ss, lambda s: length(s))))] END AS sentence
  FROM sentences)
SELECT tweet_id, sentence,
       CAST(CASE WHEN sentence IS NOT NULL THEN 2 + greatest(-2, least(2, coalesce(list_sum(list_transform(
         regexp_extract_all(lower(sentence), '[a-z]+'), lambda t: coalesce(map_extract_value({{lexicon}}, t), 0))), 0)))
       END AS INTEGER) AS cls
FROM longest
