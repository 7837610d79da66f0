SELECT
    client_id,
    CAST(row_number() OVER best_first AS INTEGER) AS list_position,
    product_id,
    category_id,
    category_code,
    event_count
FROM client_interest
JOIN product_documents USING (product_id)
WINDOW best_first AS (PARTITION BY client_id ORDER BY event_count DESC, product_id, category_id NULLS LAST)
