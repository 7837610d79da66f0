SELECT user_id AS src, product_id AS dst, event_time, event_type, user_session, CAST(price AS DOUBLE) AS price
FROM build_events
JOIN build_users USING (user_id)
WHERE product_id IS NOT NULL
