SELECT * FROM message_rows
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY row_ord) = 1
