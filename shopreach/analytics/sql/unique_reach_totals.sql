SELECT
    ['type_channel', 'type', 'channel', 'total'][grouping(campaign_type, channel) + 1] AS level,
    campaign_type,
    channel,
    count(DISTINCT user_id) AS users_received,
    count(DISTINCT user_id) FILTER (purchased_at IS NOT NULL) AS users_purchased,
    count(DISTINCT (user_id, campaign_type_id)) AS campaign_contacts
FROM message_rows
JOIN first_campaigns USING (campaign_type_id)
WHERE user_id IS NOT NULL
GROUP BY CUBE (campaign_type, channel)
