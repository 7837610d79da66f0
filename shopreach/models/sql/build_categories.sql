SELECT category_id, min(nullif(category_code, '')) AS category_code FROM raw_events GROUP BY category_id
