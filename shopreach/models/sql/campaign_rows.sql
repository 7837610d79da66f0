SELECT * EXCLUDE (is_update) FROM campaign_export_rows WHERE NOT is_update
