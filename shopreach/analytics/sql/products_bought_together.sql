WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT user_id, user_session, product_id
        FROM event_rows
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON a.user_id = b.user_id AND a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
