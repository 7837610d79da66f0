SELECT DISTINCT campaign_type_id, COLUMNS('^subject_') FROM campaign_rows
