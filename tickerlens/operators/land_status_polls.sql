-- Polled statuses as post wire records, instants as UTC text.
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS created_at,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS created_at_day,
       id_str, text, retweet_count AS retweeted_count, favorite_count, "user".id_str AS user_id
FROM status_polls
