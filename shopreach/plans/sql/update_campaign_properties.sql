SELECT
    stored.campaign_type_id, stored.campaign_id, stored.campaign_type, stored.channel, stored.topic, stored.position,
    latest.* EXCLUDE (is_update, campaign_type_id, campaign_id, campaign_type, channel, topic, position),
    latest.is_update AS matched
FROM campaign_vertices stored
JOIN campaign_export_vertices latest ON latest.campaign_type_id = stored.campaign_type_id
QUALIFY latest.is_update = max(latest.is_update) OVER (PARTITION BY stored.campaign_type_id)
