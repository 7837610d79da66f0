SELECT * FROM build_events JOIN build_users USING (user_id) WHERE user_session IS NULL OR is_uuid(user_session)
