-- New authors: lower-cased, non-empty, unseen, listed in the directory; the earliest request per key.
WITH req AS (SELECT request_id, requested_at, lower(name) AS k FROM track_requests WHERE kind = 'user'),
names AS (SELECT lower(screen_name) AS k, user_id FROM user_directory),
fresh AS (SELECT req.*, names.user_id FROM req JOIN names USING (k)
          WHERE k <> '' AND k NOT IN (SELECT username FROM tracked_users WHERE username IS NOT NULL)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY requested_at, request_id) AS r FROM fresh) AS f
           WHERE r = 1)
SELECT CAST((SELECT coalesce(max(id), 0) FROM tracked_users) + row_number() OVER (ORDER BY requested_at, request_id) AS BIGINT) AS id,
       k AS username, user_id, requested_at
FROM firsts
