-- Every exported message row, typed, with its user.
SELECT
    row_ord,
    user_of(client_id) AS user_id,
    nullif(message_id, '') AS message_id,
    client_id,
    nullif(message_type, '') || '_' || campaign_id AS campaign_type_id,
    as_time(sent_at) AS sent_at,
    as_time(opened_first_time_at) AS opened_first_time_at,
    as_time(opened_last_time_at) AS opened_last_time_at,
    as_time(clicked_first_time_at) AS clicked_first_time_at,
    as_time(clicked_last_time_at) AS clicked_last_time_at,
    as_time(unsubscribed_at) AS unsubscribed_at,
    as_time(hard_bounced_at) AS hard_bounced_at,
    as_time(soft_bounced_at) AS soft_bounced_at,
    as_time(complained_at) AS complained_at,
    as_time(blocked_at) AS blocked_at,
    as_time(purchased_at) AS purchased_at
FROM raw_messages
