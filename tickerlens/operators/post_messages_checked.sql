-- Every post message with its decoding verdict: one JSON object whose counters are JSON integers.
WITH m AS (SELECT msg_id, landed_at, value, trim(value) AS t FROM post_feed),
typed AS (
  SELECT *, CASE WHEN starts_with(t, '{') AND ends_with(t, '}') AND json_valid(t) THEN t END AS j FROM m)
SELECT msg_id, landed_at, value, j,
       j IS NOT NULL AND json_type(j) = 'OBJECT'
       AND (coalesce(json_type(j, '$.retweeted_count'), 'NULL') = 'NULL'
            OR (json_type(j, '$.retweeted_count') IN ('BIGINT', 'UBIGINT')
                AND try_cast(json_extract_string(j, '$.retweeted_count') AS BIGINT) IS NOT NULL))
       AND (coalesce(json_type(j, '$.favorite_count'), 'NULL') = 'NULL'
            OR (json_type(j, '$.favorite_count') IN ('BIGINT', 'UBIGINT')
                AND try_cast(json_extract_string(j, '$.favorite_count') AS BIGINT) IS NOT NULL)) AS ok
FROM typed
