SELECT
    piece_no,
    row_number() OVER (PARTITION BY piece_no ORDER BY row_ord) AS piece_position,
    row_ord,
    message_id,
    client_id,
    campaign_type_id
FROM (SELECT *, CAST(ntile(5) OVER (ORDER BY row_ord) AS INTEGER) AS piece_no FROM message_rows)
