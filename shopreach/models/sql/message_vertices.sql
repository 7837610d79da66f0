SELECT message_id, COLUMNS('_at$') FROM first_messages
