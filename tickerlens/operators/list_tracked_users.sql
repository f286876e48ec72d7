SELECT id, username, user_id, requested_at FROM tracked_users
