SELECT 'raw_events' AS feed, * EXCLUDE (category_id) FROM event_rows
UNION ALL
SELECT
    'raw_device_events', row_ord, as_time(event_time), nullif(event_type, ''), product_id, user_of(client_id),
    nullif(user_session, ''), as_price(price)
FROM raw_device_events
