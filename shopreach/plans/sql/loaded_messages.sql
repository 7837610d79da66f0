SELECT * FROM message_rows
WHERE message_id IS NOT NULL AND user_id IS NOT NULL
    AND (campaign_type_id IS NULL OR campaign_type_id IN (SELECT campaign_type_id FROM loaded_campaigns))
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY row_ord) = 1
