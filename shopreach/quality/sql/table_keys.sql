-- The key and the whole content, as text, of every row of the tables that have a key.
SELECT *
FROM (
    SELECT 'users', CAST(user_id AS VARCHAR), to_json(t) FROM build_users t
    UNION ALL SELECT 'user_friends', user_id_1 || ',' || user_id_2, to_json(t) FROM build_user_friends t
    UNION ALL SELECT 'user_devices', CAST(client_id AS VARCHAR), to_json(t) FROM build_user_devices t
    UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), to_json(t) FROM build_categories t
    UNION ALL SELECT 'products', CAST(id AS VARCHAR), to_json(t) FROM build_products t
    UNION ALL SELECT 'messages', CAST(message_id AS VARCHAR), to_json(t) FROM build_messages t
    UNION ALL SELECT 'campaigns', CAST(campaign_type_id AS VARCHAR), to_json(t) FROM build_campaigns t
    UNION ALL SELECT 'bulk_attributes', CAST(campaign_type_id AS VARCHAR), to_json(t) FROM build_bulk_attributes t
    UNION ALL SELECT 'subject_attributes', CAST(campaign_type_id AS VARCHAR), to_json(t) FROM build_subject_attributes t
) keyed (table_name, key_value, content)
WHERE key_value IS NOT NULL
