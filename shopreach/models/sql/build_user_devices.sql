SELECT
    client_id,
    user_of(client_id) AS user_id,
    device_of(client_id) AS device_id,
    (SELECT min(as_time(p.first_purchase_date)) FROM raw_first_purchase p WHERE p.client_id = m.client_id)
        AS first_purchase_date,
    platform,
    email_provider,
    stream
FROM (SELECT row_ord, client_id, nullif(COLUMNS(['platform', 'email_provider', 'stream']), '') FROM raw_messages) m
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY list_count([platform, email_provider, stream]) DESC, row_ord
) = 1
