SELECT
    campaign_id,
    campaign_type,
    channel,
    count(DISTINCT client_id) AS users_received,
    count(DISTINCT client_id) FILTER (purchased_at IS NOT NULL) AS users_purchased,
    round_even(10000 * users_purchased / greatest(users_received, 1), 0) / 100 AS purchase_percentage
FROM build_messages
JOIN build_campaigns USING (campaign_type_id)
GROUP BY campaign_id, campaign_type, channel
