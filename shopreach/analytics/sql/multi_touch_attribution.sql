WITH touches AS (
    SELECT
        e.row_ord, coalesce(e.price, 0) AS price, m.campaign_type_id, m.message_id IS NOT NULL AS attributed,
        count(*) OVER (PARTITION BY e.row_ord) AS touch_count,
        row_number() OVER (PARTITION BY e.row_ord ORDER BY m.clicked_first_time_at DESC, m.message_id) = 1 AS is_last
    FROM event_rows e
    LEFT JOIN first_messages m
        ON m.user_id = e.user_id AND m.clicked_first_time_at BETWEEN e.event_time - INTERVAL 7 DAYS AND e.event_time
    WHERE e.event_type = 'purchase'
)
SELECT
    attributed,
    campaign_type_id,
    count(DISTINCT row_ord) FILTER (attributed) AS touched_purchases,
    sum(1 / touch_count) AS shared_purchases,
    sum(price / touch_count) AS shared_revenue,
    count(*) FILTER (is_last) AS last_click_purchases,
    coalesce(sum(price) FILTER (is_last), 0) AS last_click_revenue
FROM touches
GROUP BY ALL
