SELECT DISTINCT campaign_type_id AS src, message_id AS dst
FROM message_rows
JOIN campaign_rows USING (campaign_type_id)
WHERE message_id IS NOT NULL
