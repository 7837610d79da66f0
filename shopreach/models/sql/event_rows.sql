-- Every exported event row, typed.
SELECT
    row_ord,
    as_time(event_time) AS event_time,
    nullif(event_type, '') AS event_type,
    product_id,
    user_id,
    nullif(user_session, '') AS user_session,
    as_price(price) AS price,
    category_id
FROM raw_events
