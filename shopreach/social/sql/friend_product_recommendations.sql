WITH bought AS (
    SELECT DISTINCT user_id, product_id FROM raw_events WHERE event_type = 'purchase' AND product_id IS NOT NULL
)
SELECT
    f.src AS user_id,
    CAST(row_number() OVER (PARTITION BY f.src ORDER BY count(*) DESC, theirs.product_id) AS INTEGER) AS list_position,
    theirs.product_id,
    count(*) AS friend_buyers
FROM friendships f
JOIN bought theirs ON theirs.user_id = f.dst
ANTI JOIN bought own ON own.user_id = f.src AND own.product_id = theirs.product_id
GROUP BY f.src, theirs.product_id
QUALIFY list_position <= 5
