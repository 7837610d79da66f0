WITH RECURSIVE smallest (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM build_users
    UNION ALL
    SELECT f.dst, min(changed.component_id)
    FROM smallest changed
    JOIN friendships f ON f.src = changed.user_id
    JOIN recurring.smallest standing ON standing.user_id = f.dst
    WHERE changed.component_id < standing.component_id
    GROUP BY f.dst
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest
