SELECT
    channel,
    CAST(isodow(sent_at) AS INTEGER) AS weekday,
    CAST(hour(sent_at) AS INTEGER) AS hour,
    count(*) AS messages,
    count(opened_first_time_at) AS opened,
    count(clicked_first_time_at) AS clicked,
    count(purchased_at) AS purchased,
    opened / messages AS open_rate
FROM first_messages
JOIN first_campaigns USING (campaign_type_id)
WHERE sent_at IS NOT NULL
GROUP BY channel, weekday, hour
