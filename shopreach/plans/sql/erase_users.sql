WITH erased AS (
    SELECT coalesce(list(user_id) FILTER (user_id IS NOT NULL), []) AS ids FROM erasure_requests
), unreceived AS (
    SELECT message_id FROM message_rows, erased
    WHERE client_id IS NOT NULL AND message_id IS NOT NULL
    GROUP BY message_id
    HAVING bool_and(list_has_any([user_id], ids))
), names AS (
    SELECT 'warehouse' AS store, unnest([
        'users', 'user_devices', 'user_friends', 'categories', 'products', 'events', 'campaigns', 'messages',
        'bulk_attributes', 'subject_attributes'
    ]) AS set_name
    UNION ALL SELECT 'documents', unnest(['users', 'products', 'events', 'campaigns', 'messages'])
    UNION ALL SELECT 'graph', set_name FROM load_property_graph
), fates AS (
    SELECT store, set_name, list_has_any(about, ids)
        OR set_name IN ('Message', 'SENT_MESSAGE') AND entity_key IN (SELECT message_id FROM unreceived) AS goes
    FROM stored_rows, erased
)
SELECT
    store,
    set_name,
    count(goes) AS rows_before,
    count(*) FILTER (NOT goes) AS rows_after,
    if(store = 'documents' AND set_name = 'users', (
        SELECT count(DISTINCT user_id) FROM listed_friends, erased
        WHERE list_contains(ids, friend) AND NOT list_contains(ids, user_id)
    ), 0) AS rows_changed
FROM names LEFT JOIN fates USING (store, set_name)
GROUP BY store, set_name
