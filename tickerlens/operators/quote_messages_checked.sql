-- Every quote message with its verdict. Bare NaN tokens are not JSON, so they are swapped for a
-- marker string before validation and read back as NaN; a quoted string in a price field rejects.
WITH m AS (SELECT msg_id, landed_at, value, trim(value) AS t FROM quote_feed),
marked AS (SELECT *, regexp_replace(t, '(:\s*)NaN(\s*[,}])', '\1"__nan__"\2', 'g') AS u FROM m),
typed AS (SELECT *, CASE WHEN starts_with(t, '{') AND ends_with(t, '}') AND json_valid(u) THEN u END AS j FROM marked)
SELECT msg_id, landed_at, value, j,
       j IS NOT NULL AND json_type(j) = 'OBJECT'
       AND (coalesce(json_type(j, '$.day_volume'), 'NULL') = 'NULL'
            OR (json_type(j, '$.day_volume') IN ('BIGINT', 'UBIGINT')
                AND try_cast(json_extract_string(j, '$.day_volume') AS BIGINT) IS NOT NULL))
       AND NOT regexp_matches(t, '"(day_open|day_high|day_low|day_close|received)"\s*:\s*"')
       AND coalesce(json_type(j, '$.day_open'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'VARCHAR')
       AND coalesce(json_type(j, '$.day_high'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'VARCHAR')
       AND coalesce(json_type(j, '$.day_low'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'VARCHAR')
       AND coalesce(json_type(j, '$.day_close'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'VARCHAR')
       AND coalesce(json_type(j, '$.received'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'VARCHAR') AS ok
FROM typed
