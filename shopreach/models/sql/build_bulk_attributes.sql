SELECT DISTINCT campaign_type_id, started_at, finished_at, total_count, ab_test, warmup_mode, hour_limit, is_test
FROM campaign_rows
WHERE campaign_type = 'bulk'
