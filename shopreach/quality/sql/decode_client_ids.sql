SELECT
    client_id,
    user_of(client_id) AS user_id,
    device_of(client_id) AS device_id,
    CASE
        WHEN client_id IS NULL THEN 'missing'
        WHEN client_id::VARCHAR NOT LIKE '151591562%' THEN 'wrong_prefix'
        WHEN client_id = 151591562 THEN 'no_user'
        WHEN length(client_id::VARCHAR) <= 18 THEN 'no_device'
        ELSE 'complete'
    END AS status,
    count(*) AS row_count
FROM (
    SELECT client_id FROM raw_messages
    UNION ALL SELECT client_id FROM raw_first_purchase
    UNION ALL SELECT client_id FROM raw_device_events
)
GROUP BY client_id
