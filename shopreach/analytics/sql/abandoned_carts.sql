SELECT
    c.row_ord,
    c.user_id,
    c.product_id,
    c.event_time AS carted_at,
    c.price,
    (
        SELECT min(m.sent_at)
        FROM message_rows m
        JOIN raw_messages r ON r.row_ord = m.row_ord AND r.message_type = 'trigger'
        WHERE m.user_id = c.user_id AND m.sent_at BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS
    ) AS reminded_at
FROM event_rows c
WHERE c.event_type = 'cart' AND c.user_id IS NOT NULL AND c.product_id IS NOT NULL AND c.event_time IS NOT NULL
    AND NOT EXISTS (
        SELECT 1
        FROM event_rows e
        WHERE e.user_id = c.user_id AND e.product_id = c.product_id
            AND e.event_type IN ('purchase', 'remove_from_cart')
            AND e.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS
    )
