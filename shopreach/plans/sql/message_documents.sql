SELECT
    CAST(earlier // chunk_size + 1 AS INTEGER) AS chunk_no,
    earlier % chunk_size + 1 AS chunk_position,
    message_id AS _id,
    campaign_type_id AS campaign_id,
    client_id,
    '{"$date":"' || iso_text(sent_at) || '"}' AS sent_at,
    iso_text(opened_first_time_at) AS opened_first_time_at,
    iso_text(opened_last_time_at) AS opened_last_time_at,
    iso_text(clicked_first_time_at) AS clicked_first_time_at,
    iso_text(clicked_last_time_at) AS clicked_last_time_at,
    iso_text(unsubscribed_at) AS unsubscribed_at,
    iso_text(hard_bounced_at) AS hard_bounced_at,
    iso_text(soft_bounced_at) AS soft_bounced_at,
    iso_text(complained_at) AS complained_at,
    iso_text(blocked_at) AS blocked_at,
    iso_text(purchased_at) AS purchased_at
FROM (
    SELECT *, row_number() OVER (ORDER BY row_ord) - 1 AS earlier, (count(*) OVER () + 5) // 6 AS chunk_size
    FROM message_rows
)
