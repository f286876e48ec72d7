-- Accepted quote messages as master rows; the NaN marker reads back as NaN.
SELECT msg_id, landed_at, json_extract_string(j, '$.ticker') AS ticker,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.date'), '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') AS DATE) END AS trading_day,
       CASE WHEN json_extract_string(j, '$.day_open') = '__nan__' THEN 'NaN'::DOUBLE ELSE CAST(json_extract(j, '$.day_open') AS DOUBLE) END AS day_open,
       CASE WHEN json_extract_string(j, '$.day_high') = '__nan__' THEN 'NaN'::DOUBLE ELSE CAST(json_extract(j, '$.day_high') AS DOUBLE) END AS day_high,
       CASE WHEN json_extract_string(j, '$.day_low') = '__nan__' THEN 'NaN'::DOUBLE ELSE CAST(json_extract(j, '$.day_low') AS DOUBLE) END AS day_low,
       CASE WHEN json_extract_string(j, '$.day_close') = '__nan__' THEN 'NaN'::DOUBLE ELSE CAST(json_extract(j, '$.day_close') AS DOUBLE) END AS day_close,
       CAST(json_extract(j, '$.day_volume') AS BIGINT) AS day_volume,
       CASE WHEN json_extract_string(j, '$.received') = '__nan__' THEN 'NaN'::DOUBLE ELSE CAST(json_extract(j, '$.received') AS DOUBLE) END AS received
FROM {{quote_messages_checked}} AS c WHERE ok
