-- Every row of the three stores, with the entity it counts as, if any, and the users it is about.
SELECT 'warehouse' AS store, 'users' AS set_name, 'user' AS entity, CAST(user_id AS VARCHAR) AS entity_key,
    [user_id] AS about
FROM build_users
UNION ALL SELECT 'warehouse', 'user_devices', 'device', dst, [src] FROM has_device_edges
UNION ALL SELECT 'warehouse', 'user_friends', 'friendship', src || ',' || dst, [src, dst] FROM friend_edges
    WHERE src <= dst
UNION ALL SELECT 'warehouse', 'categories', NULL, NULL, [] FROM category_vertices
UNION ALL SELECT 'warehouse', 'products', 'listing', id, [] FROM build_products WHERE id IS NOT NULL
UNION ALL SELECT 'warehouse', 'events', 'event', user_id, [user_id] FROM loaded_events
UNION ALL SELECT 'warehouse', 'campaigns', 'campaign', campaign_type_id, [] FROM loaded_campaigns
UNION ALL SELECT 'warehouse', 'messages', 'message', message_id, [user_id] FROM loaded_messages
UNION ALL SELECT 'warehouse', 'bulk_attributes', NULL, NULL, [] FROM loaded_campaigns WHERE campaign_type = 'bulk'
UNION ALL SELECT 'warehouse', 'subject_attributes', NULL, NULL, [] FROM loaded_campaigns
UNION ALL SELECT 'documents', 'users', 'user', user_id, [user_id] FROM build_users
UNION ALL SELECT 'documents', 'products', 'listing', id, [] FROM build_products
UNION ALL SELECT 'documents', 'events', 'event', user_id, [user_id] FROM build_events
UNION ALL SELECT 'documents', 'campaigns', 'campaign', campaign_type_id, [] FROM build_campaigns
UNION ALL SELECT 'documents', 'messages', 'message', message_id, [user_id] FROM message_rows
UNION ALL SELECT 'graph', 'User', 'user', user_id, [user_id] FROM build_users
UNION ALL SELECT 'graph', 'Device', 'device', client_id, [user_id] FROM device_vertices
UNION ALL SELECT 'graph', 'Category', NULL, NULL, [] FROM category_vertices
UNION ALL SELECT 'graph', 'Product', NULL, NULL, [] FROM product_vertices
UNION ALL SELECT 'graph', 'Campaign', 'campaign', campaign_type_id, [] FROM campaign_vertices
UNION ALL SELECT 'graph', 'Message', 'message', message_id, [] FROM first_messages
UNION ALL SELECT 'graph', 'FRIEND_WITH', if(src <= dst, 'friendship', NULL), src || ',' || dst, [src, dst]
    FROM friend_edges
UNION ALL SELECT 'graph', 'HAS_DEVICE', NULL, NULL, [src] FROM has_device_edges
UNION ALL SELECT 'graph', 'BELONGS_TO', 'listing', src || '_' || dst, [] FROM belongs_to_edges
UNION ALL SELECT 'graph', 'SENT_MESSAGE', NULL, dst, [] FROM sent_message_edges
UNION ALL SELECT 'graph', upper(src_label) || '_RECEIVED', NULL, dst, [if(src_label = 'User', src, user_of(src))]
    FROM received_edges
UNION ALL SELECT 'graph', 'PERFORMED_EVENT', 'event', src, [src] FROM performed_event_edges
