SELECT * EXCLUDE (row_ord, category_id) FROM event_rows
