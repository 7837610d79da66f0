SELECT
    'users' AS output_name,
    count(DISTINCT user_id) AS document_count,
    count(client_id) + (SELECT count(*) FROM listed_friends) AS nested_entries
FROM user_documents
UNION ALL SELECT 'products', count(*), 0 FROM product_documents
UNION ALL SELECT 'events', count(*), 0 FROM event_documents
UNION ALL
SELECT 'campaigns', count(*), count(*) FILTER (has_bulk_attributes) + count(*) FILTER (has_subject_attributes)
FROM campaign_documents
UNION ALL
SELECT 'messages_chunk_' || chunk_no, count(chunk_position), 0
FROM generate_series(1, 6) chunks (chunk_no)
LEFT JOIN message_documents USING (chunk_no)
GROUP BY chunk_no
