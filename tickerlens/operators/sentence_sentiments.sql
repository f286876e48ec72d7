-- Every sentence of each cleaned post, numbered from 0, with its class and label.
WITH cleaned AS {{clean_post_text}},
sentences AS (
  SELECT tweet_id,
         list_filter(list_transform(regexp_extract_all(coalesce(cleaned, ''), '[^.!?]+[.!?]*'), lambda s: trim(s)),
                     lambda s: length(s) > 0) AS ss
  FROM cleaned),
numbered AS (SELECT tweet_id, ss, unnest(generate_series(0, len(ss) - 1)) AS pos FROM sentences WHERE len(ss) > 0),
classed AS (
  SELECT tweet_id, pos, ss[pos + 1] AS sentence,
         CAST(2 + greatest(-2, least(2, coalesce(list_sum(list_transform(
           regexp_extract_all(lower(ss[pos + 1]), '[a-z]+'), lambda t: coalesce(map_extract_value({{lexicon}}, t), 0))), 0)))
         AS INTEGER) AS cls
  FROM numbered)
SELECT tweet_id, CAST(pos AS INTEGER) AS pos, sentence, cls,
       ['VNEGATIVE', 'NEGATIVE', 'NEUTRAL', 'POSITIVE', 'VPOSITIVE'][cls + 1] AS label
FROM classed
