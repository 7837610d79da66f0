SELECT
    CAST(date_trunc('month', event_time) AS DATE) AS purchase_month,
    array_to_string(string_split(category_code, '.')[1:depth], '.') AS category_path,
    CAST(depth AS INTEGER) AS depth,
    count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(price), 0) AS revenue
FROM (
    SELECT *, unnest(coalesce(generate_series(1, len(string_split(category_code, '.'))), [0])) AS depth
    FROM event_rows
    LEFT JOIN build_categories USING (category_id)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
GROUP BY ALL
