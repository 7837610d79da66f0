SELECT user_id AS src, friend AS dst FROM listed_friends WHERE friend IN (SELECT user_id FROM build_users)
