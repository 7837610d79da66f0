WITH stored AS (
    SELECT * EXCLUDE (row_ord, user_id) FROM first_messages
), changes AS (
    SELECT * EXCLUDE (row_ord) FROM message_update_rows QUALIFY row_ord = max(row_ord) OVER (PARTITION BY message_id)
    EXCEPT
    SELECT * FROM stored
)
SELECT message_id, 'unchanged' AS outcome, * EXCLUDE (message_id)
FROM stored
WHERE message_id NOT IN (SELECT message_id FROM changes)
UNION ALL
SELECT message_id, if(message_id IN (SELECT message_id FROM stored), 'updated', 'inserted'), * EXCLUDE (message_id)
FROM changes
