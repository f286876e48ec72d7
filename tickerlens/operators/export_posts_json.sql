-- One folder per author (missing authors share one), holding one line per post row.
SELECT nullif(user_id, '') AS user_id, count(*) AS records FROM posts GROUP BY 1
