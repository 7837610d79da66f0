-- The imported event documents, without the ids that the import makes up.
SELECT
    file_id,
    CAST(doc_position AS INTEGER) AS doc_position,
    document ->> '_id' AS given_id,
    as_time(time_text) AS event_time,
    document ->> 'event_type' AS event_type,
    CAST(document ->> 'product_id' AS BIGINT) AS product_id,
    CAST(document ->> 'user_id' AS BIGINT) AS user_id,
    document ->> 'user_session' AS user_session,
    CAST(document ->> 'price' AS DOUBLE) AS price
FROM (
    SELECT
        file_id,
        generate_subscripts(content, 1) AS doc_position,
        unnest(content) AS document,
        unnest(content) ->> '/event_time/$date' AS time_text
    FROM (
        SELECT file_id, CAST(if(json_type(body) = 'OBJECT', '[' || body || ']', body)::JSON AS JSON[]) AS content
        FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body END AS body FROM event_document_files)
    )
)
