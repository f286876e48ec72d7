SELECT msg_id, landed_at, value FROM {{post_messages_checked}} AS c WHERE NOT ok
