SELECT e.row_ord, e.user_id, e.price, m.message_id, m.campaign_type_id, m.clicked_first_time_at AS clicked_at
FROM event_rows e
LEFT JOIN first_messages m
    ON m.user_id = e.user_id AND m.clicked_first_time_at BETWEEN e.event_time - INTERVAL 7 DAYS AND e.event_time
WHERE e.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY e.row_ord ORDER BY m.clicked_first_time_at DESC, m.message_id) = 1
