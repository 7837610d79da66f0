SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
FROM table_keys
GROUP BY ALL
HAVING row_count > 1
