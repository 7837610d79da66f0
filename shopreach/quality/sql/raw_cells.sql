-- Every cell of the five core exports as text.
SELECT 'raw_messages' AS table_name, column_name, nullif(cell, '') AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_messages) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_events' AS table_name, column_name, nullif(cell, '') AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_campaigns' AS table_name, column_name, nullif(cell, '') AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_campaigns) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_first_purchase' AS table_name, column_name, nullif(cell, '') AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_first_purchase) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_friends' AS table_name, column_name, nullif(cell, '') AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_friends) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
