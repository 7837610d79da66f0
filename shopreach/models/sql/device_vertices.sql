SELECT client_id, user_id FROM build_user_devices
