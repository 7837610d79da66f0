SELECT
    campaign_type_id,
    channel,
    count(message_id) AS messages,
    count(message_id) FILTER (hard_bounced_at IS NULL AND soft_bounced_at IS NULL AND blocked_at IS NULL) AS delivered,
    count(opened_first_time_at) AS opened,
    count(clicked_first_time_at) AS clicked,
    count(purchased_at) AS purchased,
    count(unsubscribed_at) AS unsubscribed,
    count(complained_at) AS complained,
    opened / nullif(delivered, 0) AS open_rate,
    clicked / nullif(delivered, 0) AS click_rate,
    purchased / nullif(delivered, 0) AS purchase_rate
FROM first_campaigns
LEFT JOIN first_messages USING (campaign_type_id)
GROUP BY campaign_type_id, channel
