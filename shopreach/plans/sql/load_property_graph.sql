SELECT 'User' AS set_name, 'vertex' AS kind, count(*) AS element_count FROM build_users
UNION ALL SELECT 'Device', 'vertex', count(*) FROM device_vertices
UNION ALL SELECT 'Category', 'vertex', count(*) FROM category_vertices
UNION ALL SELECT 'Product', 'vertex', count(*) FROM product_vertices
UNION ALL SELECT 'Campaign', 'vertex', count(*) FROM campaign_vertices
UNION ALL SELECT 'Message', 'vertex', count(*) FROM message_vertices
UNION ALL SELECT 'FRIEND_WITH', 'edge', count(*) FROM friend_edges
UNION ALL SELECT 'HAS_DEVICE', 'edge', count(*) FROM has_device_edges
UNION ALL SELECT 'BELONGS_TO', 'edge', count(*) FROM belongs_to_edges
UNION ALL SELECT 'SENT_MESSAGE', 'edge', count(*) FROM sent_message_edges
UNION ALL SELECT 'DEVICE_RECEIVED', 'edge', count(*) FROM received_edges WHERE src_label = 'Device'
UNION ALL SELECT 'USER_RECEIVED', 'edge', count(*) FROM received_edges WHERE src_label = 'User'
UNION ALL SELECT 'PERFORMED_EVENT', 'edge', count(*) FROM performed_event_edges
