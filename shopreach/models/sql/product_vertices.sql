SELECT
    product_id,
    id AS composite_id,
    category_id,
    brand,
    coalesce((SELECT string_agg(dst, ',' ORDER BY dst) FROM belongs_to_edges WHERE src = product_id), '') AS belongs_to
FROM build_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY id NULLS LAST) = 1
