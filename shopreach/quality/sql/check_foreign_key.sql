SELECT child_table, child_column, missing_value, parent_table, count(*) AS row_count
FROM (
    SELECT 'user_friends', 'user_id_1', user_id_1::VARCHAR, 'users' FROM build_user_friends
    UNION ALL SELECT 'user_friends', 'user_id_2', user_id_2::VARCHAR, 'users' FROM build_user_friends
    UNION ALL SELECT 'events', 'user_id', user_id::VARCHAR, 'users' FROM build_events
    UNION ALL SELECT 'user_devices', 'user_id', user_id::VARCHAR, 'users' FROM build_user_devices
    UNION ALL SELECT 'products', 'category_id', category_id::VARCHAR, 'categories' FROM build_products
    UNION ALL SELECT 'messages', 'client_id', client_id::VARCHAR, 'user_devices' FROM build_messages
    UNION ALL SELECT 'messages', 'campaign_type_id', campaign_type_id, 'campaigns' FROM build_messages
    UNION ALL SELECT 'bulk_attributes', 'campaign_type_id', campaign_type_id, 'campaigns' FROM build_bulk_attributes
    UNION ALL SELECT 'subject_attributes', 'campaign_type_id', campaign_type_id, 'campaigns'
        FROM build_subject_attributes
) links (child_table, child_column, missing_value, parent_table)
WHERE missing_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM table_keys WHERE table_name = parent_table AND key_value = missing_value)
GROUP BY ALL
