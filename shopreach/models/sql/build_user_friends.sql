SELECT DISTINCT
    least(friend1, friend2) AS user_id_1,
    CASE WHEN friend1 IS NOT NULL AND friend2 IS NOT NULL THEN greatest(friend1, friend2) END AS user_id_2
FROM raw_friends
