SELECT
    u.user_id,
    CAST(count(d.client_id) OVER (PARTITION BY u.user_id ORDER BY d.client_id) AS INTEGER) AS device_position,
    coalesce((SELECT string_agg(friend, ',' ORDER BY friend) FROM listed_friends f WHERE f.user_id = u.user_id), '')
        AS friends,
    d.client_id,
    CASE WHEN d.client_id IS NOT NULL THEN coalesce(d.device_id, -1) END AS device_id,
    iso_text(d.first_purchase_date) AS first_purchase_date,
    d.platform,
    d.email_provider,
    CASE WHEN d.client_id IS NOT NULL THEN coalesce(d.stream, '') END AS stream
FROM build_users u
LEFT JOIN build_user_devices d ON d.user_id = u.user_id
