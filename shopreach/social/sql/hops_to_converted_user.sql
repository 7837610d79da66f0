WITH RECURSIVE reached (user_id, hops, nearest_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM message_rows WHERE purchased_at IS NOT NULL AND user_id IS NOT NULL
    UNION ALL
    SELECT f.dst, min(frontier.hops) + 1, min(frontier.nearest_user_id)
    FROM reached frontier
    JOIN friendships f ON f.src = frontier.user_id
    ANTI JOIN recurring.reached settled ON settled.user_id = f.dst
    GROUP BY f.dst
)
SELECT user_id, hops, nearest_user_id FROM build_users LEFT JOIN reached USING (user_id)
