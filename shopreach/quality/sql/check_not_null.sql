SELECT table_name, column_name, total_rows - filled AS null_rows, total_rows
FROM (
    SELECT 'users', 'user_id', count(user_id), count(*) FROM build_users
    UNION ALL SELECT 'events', 'user_id', count(user_id), count(*) FROM build_events
    UNION ALL SELECT 'user_friends', 'user_id_1', count(user_id_1), count(*) FROM build_user_friends
    UNION ALL SELECT 'user_friends', 'user_id_2', count(user_id_2), count(*) FROM build_user_friends
    UNION ALL SELECT 'user_devices', 'client_id', count(client_id), count(*) FROM build_user_devices
    UNION ALL SELECT 'user_devices', 'user_id', count(user_id), count(*) FROM build_user_devices
    UNION ALL SELECT 'categories', 'category_id', count(category_id), count(*) FROM build_categories
    UNION ALL SELECT 'products', 'id', count(id), count(*) FROM build_products
    UNION ALL SELECT 'products', 'product_id', count(product_id), count(*) FROM build_products
    UNION ALL SELECT 'campaigns', 'campaign_type_id', count(campaign_type_id), count(*) FROM build_campaigns
    UNION ALL SELECT 'campaigns', 'campaign_id', count(campaign_id), count(*) FROM build_campaigns
    UNION ALL SELECT 'campaigns', 'campaign_type', count(campaign_type), count(*) FROM build_campaigns
    UNION ALL SELECT 'campaigns', 'channel', count(channel), count(*) FROM build_campaigns
    UNION ALL SELECT 'messages', 'message_id', count(message_id), count(*) FROM build_messages
    UNION ALL SELECT 'messages', 'client_id', count(client_id), count(*) FROM build_messages
    UNION ALL SELECT 'bulk_attributes', 'campaign_type_id', count(campaign_type_id), count(*) FROM build_bulk_attributes
    UNION ALL SELECT 'subject_attributes', 'campaign_type_id', count(campaign_type_id), count(*)
        FROM build_subject_attributes
) counts (table_name, column_name, filled, total_rows)
