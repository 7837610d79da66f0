SELECT DISTINCT user_of(client_id) AS user_id
FROM (SELECT client_id FROM raw_messages UNION ALL SELECT client_id FROM raw_first_purchase)
WHERE user_id IS NOT NULL
