SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (
    SELECT
        user_id,
        CAST(max(max(event_time::DATE)) OVER () - max(event_time::DATE) AS INTEGER) AS recency_days,
        count(DISTINCT event_time) AS order_count,
        coalesce(sum(price), 0) AS spend
    FROM event_rows
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
