WITH usable AS (
    SELECT * FROM event_rows WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL
), depths AS (
    SELECT v.user_id, v.user_session, max(list_count([v.row_ord, c.row_ord, p.row_ord])) AS depth
    FROM (SELECT * FROM usable WHERE event_type = 'view' AND product_id IS NOT NULL) v
    LEFT JOIN (SELECT * FROM usable WHERE event_type = 'cart') c
        ON c.user_id = v.user_id AND c.user_session = v.user_session AND c.product_id = v.product_id
        AND c.event_time >= v.event_time
    LEFT JOIN (SELECT * FROM usable WHERE event_type = 'purchase') p
        ON p.user_id = c.user_id AND p.user_session = c.user_session AND p.product_id = c.product_id
        AND p.event_time >= c.event_time
    GROUP BY ALL
)
SELECT
    user_id,
    user_session,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
    CAST(coalesce(max(depth), 0) AS INTEGER) AS funnel_depth
FROM usable
LEFT JOIN depths USING (user_id, user_session)
GROUP BY user_id, user_session
