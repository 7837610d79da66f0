SELECT
    table_name,
    column_name,
    cell AS bad_value,
    CASE
        WHEN ends_with(column_name, '_at') OR column_name IN ('event_time', 'first_purchase_date') THEN 'time'
        WHEN column_name = 'price' THEN 'price'
        WHEN column_name = 'user_session' THEN 'uuid'
        WHEN column_name IN ('position', 'total_count', 'subject_length') THEN 'whole'
        WHEN column_name = 'hour_limit' THEN 'number'
        WHEN starts_with(column_name, 'subject_with') OR column_name IN ('ab_test', 'warmup_mode', 'is_test')
            THEN 'flag'
    END AS expected_type,
    count(*) AS row_count
FROM raw_cells
WHERE cell IS NOT NULL AND CASE expected_type
    WHEN 'time' THEN as_time(cell) IS NULL
    WHEN 'price' THEN as_price(cell) IS NULL
    WHEN 'uuid' THEN NOT is_uuid(cell)
    WHEN 'whole' THEN as_whole(cell) IS NULL OR (column_name = 'position' AND TRY_CAST(as_whole(cell) AS INT) IS NULL)
    WHEN 'number' THEN as_number(cell) IS NULL
    WHEN 'flag' THEN as_flag(cell) IS NULL
END
GROUP BY ALL
