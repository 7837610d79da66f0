-- All the delays whose percentiles are estimated, ascending.
SELECT channel, stage, list(delay ORDER BY delay) AS delays
FROM (
    SELECT
        channel,
        unnest(['open', 'click', 'purchase']) AS stage,
        (epoch_us(unnest([opened_first_time_at, clicked_first_time_at, purchased_at])) - epoch_us(sent_at)) / 1e6
            AS delay
    FROM first_messages
    JOIN first_campaigns USING (campaign_type_id)
)
WHERE delay >= 0
GROUP BY ALL
