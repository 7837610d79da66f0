SELECT *
FROM (
    SELECT 'Device' AS src_label, client_id AS src, message_id AS dst FROM message_rows
    UNION
    SELECT 'User', user_id, message_id FROM message_rows
)
WHERE src IS NOT NULL AND dst IS NOT NULL
