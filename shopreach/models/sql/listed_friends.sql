-- Everybody whom a known user is paired with, known or not.
SELECT user_id, friend
FROM (SELECT friend1 AS user_id, friend2 AS friend FROM raw_friends UNION SELECT friend2, friend1 FROM raw_friends)
JOIN build_users USING (user_id)
WHERE friend IS NOT NULL
