SELECT DISTINCT campaign_type_id, campaign_id, campaign_type, channel, topic, position FROM campaign_rows
