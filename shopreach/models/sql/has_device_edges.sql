SELECT DISTINCT user_id AS src, client_id AS dst FROM message_rows WHERE user_id IS NOT NULL
