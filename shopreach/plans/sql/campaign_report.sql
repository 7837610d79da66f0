SELECT
    summary,
    label,
    CAST(coalesce(amount, 0) AS BIGINT) AS amount,
    round_even(1000 * amount / nullif(sum(amount) OVER (PARTITION BY summary), 0), 0) / 10 AS share_pct
FROM (
    SELECT 'purchase_ratio', 'Purchased', sum(users_purchased) FROM campaign_conversion
    UNION ALL SELECT 'purchase_ratio', 'Not Purchased', sum(users_received - users_purchased) FROM campaign_conversion
    UNION ALL SELECT 'reach_by_campaign_type', campaign_type, sum(users_received) FROM campaign_conversion GROUP BY ALL
    UNION ALL SELECT 'campaigns_by_channel', channel, count(*) FROM campaign_conversion GROUP BY ALL
    UNION ALL SELECT 'reach_by_channel', channel, sum(users_received) FROM campaign_conversion GROUP BY ALL
) amounts (summary, label, amount)
WHERE label IS NOT NULL
