SELECT
    campaign_id,
    campaign_type,
    channel,
    count(DISTINCT user_id) AS users_received,
    count(DISTINCT user_id) FILTER (purchased_at IS NOT NULL) AS users_purchased,
    (20000 * users_purchased + users_received) // (2 * users_received) / 100 AS purchase_percentage
FROM build_messages
JOIN build_user_devices USING (client_id)
JOIN build_campaigns USING (campaign_type_id)
WHERE user_id IS NOT NULL
GROUP BY campaign_id, campaign_type, channel
