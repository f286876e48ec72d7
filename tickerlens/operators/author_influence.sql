-- Influence per author: 120 steps along the mentions from equal shares, then scaled to a total of 1.
WITH RECURSIVE
said AS (
    SELECT DISTINCT user_id AS source, tweet_id,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '@([a-z0-9_]+)', 1)) AS name
    FROM posts WHERE tweet_id IS NOT NULL),
links AS (
    SELECT s.source, t.user_id AS target, count(DISTINCT s.tweet_id) AS posts
    FROM said AS s
    JOIN user_directory AS a ON a.user_id = s.source
    JOIN user_directory AS t ON translate(t.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = s.name
    WHERE s.source <> t.user_id
    GROUP BY ALL),
shares AS (
    SELECT source, target, posts / sum(posts) OVER (PARTITION BY source) AS share FROM links
    UNION ALL SELECT user_id, user_id, 0.0 FROM user_directory),
held AS (
    SELECT 0 AS step, user_id, 1.0::DOUBLE AS holds FROM user_directory
    UNION ALL
    SELECT h.step + 1, s.target, 1 + 0.85::DOUBLE * sum(h.holds * s.share)
    FROM held AS h JOIN shares AS s ON s.source = h.user_id
    WHERE h.step < 120
    GROUP BY h.step, s.target)
SELECT d.user_id, d.screen_name, d.user_id IN (SELECT user_id FROM tracked_users WHERE user_id IS NOT NULL) AS tracked,
       (SELECT count(*) FROM links AS l WHERE l.target = d.user_id) AS mentioned_by,
       h.holds / sum(h.holds) OVER () AS score
FROM user_directory AS d JOIN held AS h ON h.user_id = d.user_id AND h.step = 120
