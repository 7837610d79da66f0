WITH originals (table_name, content) AS (
    SELECT 'users', to_json(t) FROM build_users t
    UNION ALL SELECT 'user_devices', to_json(t) FROM build_user_devices t
    UNION ALL SELECT 'user_friends', to_json(t) FROM build_user_friends t
    UNION ALL SELECT 'categories', to_json(t) FROM build_categories t
    UNION ALL SELECT 'products', to_json(t) FROM build_products t
    UNION ALL SELECT 'events', to_json(t) FROM build_events t
    UNION ALL SELECT 'campaigns', to_json(t) FROM build_campaigns t
    UNION ALL SELECT 'messages', to_json(t) FROM build_messages t
    UNION ALL SELECT 'bulk_attributes', to_json(t) FROM build_bulk_attributes t
    UNION ALL SELECT 'subject_attributes', to_json(t) FROM build_subject_attributes t
), restored AS (
    -- These five come back unchanged, as long as a double holds every price to the cent.
    SELECT * FROM originals WHERE table_name IN ('users', 'products', 'events', 'campaigns', 'messages')
    UNION ALL SELECT 'user_devices', to_json(t) FROM build_user_devices t WHERE user_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'user_friends', to_json(t)
        FROM (SELECT least(user_id, friend) AS user_id_1, greatest(user_id, friend) AS user_id_2 FROM listed_friends) t
    UNION ALL SELECT DISTINCT 'categories', to_json(t) FROM (SELECT category_id, category_code FROM product_documents) t
    UNION ALL SELECT 'bulk_attributes', to_json(t) FROM (
        SELECT campaign_type_id, started_at, finished_at, total_count, ab_test, warmup_mode, hour_limit, is_test
        FROM campaign_vertices WHERE campaign_type = 'bulk'
    ) t
    UNION ALL SELECT 'subject_attributes', to_json(t)
        FROM (SELECT campaign_type_id, COLUMNS('^subject_') FROM campaign_vertices) t
), copies AS (
    SELECT table_name, count(*) FILTER (is_restored) AS now, count(*) FILTER (NOT is_restored) AS earlier
    FROM (SELECT *, false AS is_restored FROM originals UNION ALL SELECT *, true FROM restored)
    GROUP BY table_name, content
)
SELECT
    table_name,
    CAST(coalesce(sum(now), 0) AS BIGINT) AS restored_rows,
    CAST(sum(greatest(earlier - now, 0)) AS BIGINT) AS lost_rows,
    CAST(sum(greatest(now - earlier, 0)) AS BIGINT) AS added_rows
FROM unnest([
    'users', 'user_devices', 'user_friends', 'categories', 'products', 'events', 'campaigns', 'messages',
    'bulk_attributes', 'subject_attributes'
]) names (table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
