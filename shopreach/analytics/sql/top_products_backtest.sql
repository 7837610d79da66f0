WITH usable AS (
    SELECT * FROM event_rows
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'purchase')
), history AS (
    SELECT * FROM usable WHERE event_time < '2024-06-01'
), personal AS (
    SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) AS own_rank
    FROM history
    GROUP BY user_id, product_id
), popular AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS shop_rank
    FROM history
    GROUP BY product_id
), later AS (
    SELECT user_id, own_rank, shop_rank
    FROM usable
    LEFT JOIN personal USING (user_id, product_id)
    LEFT JOIN popular USING (product_id)
    WHERE event_time >= '2024-06-01' AND event_type = 'purchase' AND user_id IN (SELECT user_id FROM history)
), counts AS (
    SELECT
        k,
        (SELECT count(DISTINCT user_id) FROM later) AS tested_users,
        (SELECT count(DISTINCT user_id) FROM later WHERE own_rank <= k) AS personal_hits,
        (SELECT count(DISTINCT user_id) FROM later WHERE shop_rank <= k) AS popular_hits
    FROM (VALUES (1), (2), (3), (4), (5)) lengths (k)
)
SELECT
    *,
    personal_hits / nullif(tested_users, 0) AS personal_hit_rate,
    popular_hits / nullif(tested_users, 0) AS popular_hit_rate
FROM counts
