SELECT * EXCLUDE (row_ord, user_id) FROM message_rows
