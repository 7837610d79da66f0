SELECT
    product_id || '_' || category_id AS id,
    product_id,
    first(brand ORDER BY row_ord) FILTER (brand <> '') AS brand,
    category_id
FROM raw_events
GROUP BY product_id, category_id
