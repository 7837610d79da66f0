SELECT * EXCLUDE (is_update) FROM campaign_export_vertices WHERE NOT is_update
