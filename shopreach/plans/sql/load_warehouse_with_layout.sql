SELECT
    'messages' AS table_name,
    CAST(sent_at AS DATE) AS calendar_day,
    count(*) AS row_count,
    count(*) FILTER (client_id IN (SELECT client_id FROM build_user_devices WHERE user_id IS NOT NULL)) AS linked_rows
FROM build_messages
GROUP BY calendar_day
UNION ALL
SELECT
    'events',
    CAST(event_time AS DATE) AS calendar_day,
    count(*),
    count(*) FILTER (user_id IN (SELECT user_id FROM build_user_devices))
FROM build_events
GROUP BY calendar_day
