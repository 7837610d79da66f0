SELECT
    entity,
    entity_key,
    count(*) FILTER (store = 'warehouse') AS in_warehouse,
    count(*) FILTER (store = 'documents') AS in_documents,
    count(*) FILTER (store = 'graph') AS in_graph
FROM (
    SELECT store, entity, entity_key FROM stored_rows
    UNION ALL SELECT 'documents', 'device', dst FROM has_device_edges
    UNION ALL SELECT DISTINCT 'documents', 'friendship', least(user_id, friend) || ',' || greatest(user_id, friend)
        FROM listed_friends
)
WHERE entity IS NOT NULL AND entity_key IS NOT NULL
GROUP BY entity, entity_key
HAVING in_warehouse <> in_documents OR in_warehouse <> in_graph
