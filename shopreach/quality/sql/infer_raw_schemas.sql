SELECT
    table_name,
    column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(as_whole(cell)) THEN 'bigint'
        WHEN count(as_number(cell)) THEN 'double'
        WHEN count(as_flag(cell)) THEN 'boolean'
        WHEN count(as_time(cell)) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(raw_cells.column_name) - count(cell) AS null_count,
    CAST(max(length(cell)) AS INTEGER) AS max_length
FROM information_schema.columns
LEFT JOIN raw_cells USING (table_name, column_name)
WHERE table_name IN ('raw_messages', 'raw_events', 'raw_campaigns', 'raw_first_purchase', 'raw_friends')
GROUP BY table_name, column_name
