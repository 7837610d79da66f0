SELECT message_id, 'existing' AS origin, COLUMNS('_at$') FROM message_vertices
UNION ALL
SELECT message_id, 'inserted', COLUMNS('_at$')
FROM message_update_rows
WHERE message_id NOT IN (SELECT message_id FROM message_vertices)
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY message_id)
