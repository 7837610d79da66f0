SELECT * FROM campaign_rows
WHERE campaign_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_type_id ORDER BY row_ord) = 1
