SELECT DISTINCT user_id FROM posts
