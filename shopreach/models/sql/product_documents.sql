SELECT id AS _id, product_id, brand, category_id, category_code
FROM build_products
LEFT JOIN build_categories USING (category_id)
