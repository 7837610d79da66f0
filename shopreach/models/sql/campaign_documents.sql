SELECT
    c.campaign_type_id AS _id, c.campaign_id, c.campaign_type, c.channel, c.topic, c.position,
    v.campaign_type IS NOT DISTINCT FROM 'bulk' AS has_bulk_attributes,
    iso_text(v.started_at) AS started_at,
    iso_text(v.finished_at) AS finished_at,
    v.total_count, v.ab_test, v.warmup_mode, v.hour_limit, v.is_test,
    v.campaign_type_id IS NOT NULL AS has_subject_attributes,
    COLUMNS('^subject_')
FROM build_campaigns c
LEFT JOIN campaign_vertices v ON v.campaign_type_id = c.campaign_type_id
