-- Cells whose key, name and value are valid UTF-8, split into horizon and qualifier.
SELECT store, k AS key, split_part(c, ':', 1) AS horizon,
       CASE WHEN strpos(c, ':') > 0 THEN substr(c, strpos(c, ':') + 1) END AS qualifier, v AS value,
       CASE WHEN regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(v AS DOUBLE) END AS num
FROM (SELECT store, try(decode(row_key)) AS k, try(decode(cell)) AS c, try(decode(value)) AS v FROM serving_cells) AS t
WHERE k IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL
