SELECT *, triangles / greatest(friend_count * (friend_count - 1) / 2, 1) AS clustering
FROM (
    SELECT user_id, (SELECT count(*) FROM friendships WHERE src = user_id) AS friend_count, count(corner) AS triangles
    FROM build_users
    LEFT JOIN (
        SELECT a.src AS corner
        FROM friendships a
        JOIN friendships b ON b.src = a.src AND a.dst < b.dst
        JOIN friendships c ON c.src = a.dst AND c.dst = b.dst
    ) ON corner = user_id
    GROUP BY user_id
)
