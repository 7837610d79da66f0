SELECT *
FROM (
    SELECT 'users', count(*), count(*), 0, NULL, NULL FROM build_users
    UNION ALL SELECT 'events', count(*), count(*), 0, min(event_time), max(event_time) FROM build_events
    UNION ALL SELECT 'products', count(*), count(DISTINCT _id), count(*) - count(_id), NULL, NULL FROM product_documents
    UNION ALL
    SELECT 'campaigns', count(*), count(DISTINCT _id), count(*) - count(_id), NULL, NULL FROM campaign_documents
    UNION ALL
    SELECT 'messages', count(*), count(DISTINCT message_id), count(*) - count(message_id), min(sent_at), max(sent_at)
    FROM build_messages
) stored (collection_name, document_count, distinct_ids, missing_ids, earliest, latest)
