SELECT * FROM status_polls AS s WHERE s."user".id_str IN (SELECT user_id FROM tracked_users)
