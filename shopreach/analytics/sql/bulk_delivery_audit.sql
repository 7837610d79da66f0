SELECT
    campaign_type_id,
    total_count,
    count(message_id) AS messages,
    count(*) FILTER (sent_at < started_at OR sent_at > finished_at) AS outside_window,
    coalesce(max(sent_that_hour), 0) AS peak_hour_messages,
    CASE WHEN hour_limit IS NOT NULL
        THEN count(DISTINCT date_trunc('hour', sent_at)) FILTER (sent_that_hour > hour_limit) END AS hours_over_limit
FROM campaign_vertices
LEFT JOIN (
    SELECT *, count(sent_at) OVER (PARTITION BY campaign_type_id, date_trunc('hour', sent_at)) AS sent_that_hour
    FROM first_messages
) USING (campaign_type_id)
WHERE campaign_type = 'bulk'
GROUP BY campaign_type_id, total_count, hour_limit
