SELECT
    channel,
    feature,
    count(*) FILTER (flag) AS messages_with,
    count(opened_first_time_at) FILTER (flag) AS opened_with,
    count(*) FILTER (flag IS NOT TRUE) AS messages_without,
    count(opened_first_time_at) FILTER (flag IS NOT TRUE) AS opened_without,
    CASE WHEN messages_with > 0 AND opened_without > 0
        THEN (opened_with / messages_with) / (opened_without / messages_without) END AS open_lift
FROM (SELECT * FROM first_campaigns UNPIVOT INCLUDE NULLS (flag FOR feature IN (COLUMNS('^subject_with'))))
JOIN first_messages USING (campaign_type_id)
GROUP BY channel, feature
