SELECT DISTINCT product_id AS src, category_id AS dst FROM raw_events WHERE src IS NOT NULL AND dst IS NOT NULL
