SELECT
    email_provider,
    CAST(date_trunc('month', sent_at) AS DATE) AS sent_month,
    count(*) AS messages,
    count(hard_bounced_at) AS hard_bounced,
    count(soft_bounced_at) AS soft_bounced,
    count(blocked_at) AS blocked,
    count(complained_at) AS complained,
    count(coalesce(hard_bounced_at, soft_bounced_at, blocked_at)) / count(*) AS failure_rate
FROM first_messages
JOIN first_campaigns USING (campaign_type_id)
LEFT JOIN build_user_devices USING (client_id)
WHERE channel = 'email' AND sent_at IS NOT NULL
GROUP BY ALL
