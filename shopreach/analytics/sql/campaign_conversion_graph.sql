SELECT
    c.campaign_id,
    c.campaign_type,
    c.channel,
    count(DISTINCT r.src) AS users_received,
    count(DISTINCT r.src) FILTER (m.purchased_at IS NOT NULL) AS users_purchased,
    (20000 * users_purchased + users_received) // greatest(2 * users_received, 1) / 100 AS purchase_percentage
FROM campaign_vertices c
JOIN sent_message_edges s ON s.src = c.campaign_type_id
JOIN message_vertices m ON m.message_id = s.dst
LEFT JOIN received_edges r ON r.dst = m.message_id AND r.src_label = 'User'
GROUP BY c.campaign_id, c.campaign_type, c.channel
