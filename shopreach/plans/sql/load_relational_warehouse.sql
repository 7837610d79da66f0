WITH judged_users AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'null'
    END AS verdict
    FROM build_users
), judged_categories AS (
    SELECT *, CASE
        WHEN category_id IS NULL THEN 'null'
    END AS verdict
    FROM build_categories
), judged_campaigns AS (
    SELECT *, CASE
        WHEN campaign_type_id IS NULL OR campaign_id IS NULL OR campaign_type IS NULL OR channel IS NULL THEN 'null'
    END AS verdict
    FROM build_campaigns
), judged_user_devices AS (
    SELECT *, CASE
        WHEN client_id IS NULL OR user_id IS NULL THEN 'null'
        WHEN user_id NOT IN (SELECT user_id FROM judged_users WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_user_devices
), judged_user_friends AS (
    SELECT *, CASE
        WHEN user_id_1 IS NULL OR user_id_2 IS NULL THEN 'null'
        WHEN user_id_1 NOT IN (SELECT user_id FROM judged_users WHERE verdict IS NULL) THEN 'orphan'
        WHEN user_id_2 NOT IN (SELECT user_id FROM judged_users WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_user_friends
), judged_products AS (
    SELECT *, CASE
        WHEN id IS NULL OR product_id IS NULL THEN 'null'
        WHEN category_id NOT IN (SELECT category_id FROM judged_categories WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_products
), judged_events AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'null'
        WHEN NOT is_uuid(user_session) THEN 'type'
        WHEN user_id NOT IN (SELECT user_id FROM judged_users WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_events
), judged_messages AS (
    SELECT *, CASE
        WHEN message_id IS NULL OR client_id IS NULL THEN 'null'
        WHEN client_id NOT IN (SELECT client_id FROM judged_user_devices WHERE verdict IS NULL) THEN 'orphan'
        WHEN campaign_type_id NOT IN (SELECT campaign_type_id FROM judged_campaigns WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_messages
), judged_bulk_attributes AS (
    SELECT *, CASE
        WHEN campaign_type_id IS NULL THEN 'null'
        WHEN campaign_type_id NOT IN (SELECT campaign_type_id FROM judged_campaigns WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_bulk_attributes
), judged_subject_attributes AS (
    SELECT *, CASE
        WHEN campaign_type_id IS NULL THEN 'null'
        WHEN campaign_type_id NOT IN (SELECT campaign_type_id FROM judged_campaigns WHERE verdict IS NULL) THEN 'orphan'
    END AS verdict
    FROM build_subject_attributes
)
SELECT
    table_name,
    count(DISTINCT key_value) FILTER (verdict IS NULL) AS loaded,
    count(*) FILTER (verdict = 'null') AS rejected_null,
    count(*) FILTER (verdict = 'type') AS rejected_type,
    count(*) FILTER (verdict = 'orphan') AS rejected_orphan,
    count(key_value) FILTER (verdict IS NULL) - loaded AS rejected_duplicate
FROM unnest([
    'users', 'categories', 'campaigns', 'user_devices', 'user_friends', 'products', 'events', 'messages',
    'bulk_attributes', 'subject_attributes'
]) names (table_name)
LEFT JOIN (
    SELECT 'users', CAST(user_id AS VARCHAR), verdict FROM judged_users
    UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), verdict FROM judged_categories
    UNION ALL SELECT 'campaigns', CAST(campaign_type_id AS VARCHAR), verdict FROM judged_campaigns
    UNION ALL SELECT 'user_devices', CAST(client_id AS VARCHAR), verdict FROM judged_user_devices
    UNION ALL SELECT 'user_friends', CAST(user_id_1 || ',' || user_id_2 AS VARCHAR), verdict FROM judged_user_friends
    UNION ALL SELECT 'products', CAST(id AS VARCHAR), verdict FROM judged_products
    UNION ALL SELECT 'events', CAST(row_number() OVER () AS VARCHAR), verdict FROM judged_events
    UNION ALL SELECT 'messages', CAST(message_id AS VARCHAR), verdict FROM judged_messages
    UNION ALL SELECT 'bulk_attributes', CAST(campaign_type_id AS VARCHAR), verdict FROM judged_bulk_attributes
    UNION ALL SELECT 'subject_attributes', CAST(campaign_type_id AS VARCHAR), verdict FROM judged_subject_attributes
) verdicts (table_name, key_value, verdict) USING (table_name)
GROUP BY table_name
