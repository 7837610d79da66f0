-- Views and purchases per client and product; each device has all the events of its user.
SELECT client_id, product_id, count(*) AS event_count
FROM build_events
JOIN build_user_devices USING (user_id)
WHERE event_type IN ('view', 'purchase')
GROUP BY ALL
