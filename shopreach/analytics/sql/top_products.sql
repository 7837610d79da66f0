SELECT client_id, product_id, category_id, category_code, event_count
FROM (
    SELECT * FROM client_interest
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY event_count DESC, product_id NULLS LAST) <= 5
)
JOIN product_documents USING (product_id)
WHERE category_id IS NOT NULL
