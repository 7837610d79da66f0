SELECT
    table_name,
    CAST(len([cell FOR cell IN cells IF cell <> '']) AS INTEGER) AS filled_cells,
    CAST(len(cells) AS INTEGER) AS column_count,
    count(*) AS row_count
FROM (
    SELECT 'raw_messages', [*COLUMNS(*)] FROM (SELECT COLUMNS(* EXCLUDE row_ord)::VARCHAR FROM raw_messages)
    UNION ALL SELECT 'raw_events', [*COLUMNS(*)] FROM (SELECT COLUMNS(* EXCLUDE row_ord)::VARCHAR FROM raw_events)
    UNION ALL SELECT 'raw_campaigns', [*COLUMNS(*)] FROM (SELECT COLUMNS(* EXCLUDE row_ord)::VARCHAR FROM raw_campaigns)
    UNION ALL SELECT 'raw_first_purchase', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_first_purchase)
    UNION ALL SELECT 'raw_friends', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_friends)
) exported (table_name, cells)
GROUP BY ALL
