WITH sends AS (
    SELECT m.*, c.channel FROM first_messages m JOIN first_campaigns c USING (campaign_type_id)
), opt_outs AS (
    SELECT client_id, channel, opted_out_at, reason
    FROM sends UNPIVOT (opted_out_at FOR reason IN (unsubscribed_at, complained_at, hard_bounced_at))
    QUALIFY row_number() OVER (
        PARTITION BY client_id, channel
        ORDER BY opted_out_at, list_position(['unsubscribed_at', 'complained_at', 'hard_bounced_at'], reason)
    ) = 1
)
SELECT message_id, client_id, channel, campaign_type_id, sent_at, opted_out_at, reason
FROM sends
JOIN opt_outs USING (client_id, channel)
WHERE sent_at > opted_out_at
