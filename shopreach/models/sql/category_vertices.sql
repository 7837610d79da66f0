SELECT * FROM build_categories WHERE category_id IS NOT NULL
