SELECT m.campaign_type_id, f.dst AS user_id, count(DISTINCT m.user_id) AS converted_friends
FROM message_rows m
JOIN first_campaigns c ON c.campaign_type_id = m.campaign_type_id
JOIN friendships f ON f.src = m.user_id
WHERE m.purchased_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM message_rows r WHERE r.campaign_type_id = m.campaign_type_id AND r.user_id = f.dst)
GROUP BY m.campaign_type_id, f.dst
