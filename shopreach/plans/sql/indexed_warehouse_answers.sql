SELECT
    'campaign_conversion' AS answer, campaign_id, campaign_type, channel,
    count(DISTINCT user_id) AS users_received,
    count(DISTINCT user_id) FILTER (purchased_at IS NOT NULL) AS users_purchased,
    (20000 * users_purchased + users_received) // (2 * users_received) / 100 AS purchase_percentage
FROM loaded_messages JOIN loaded_campaigns USING (campaign_type_id)
GROUP BY campaign_id, campaign_type, channel
UNION ALL BY NAME
SELECT 'top_products' AS answer, client_id, product_id, category_id, category_code, event_count
FROM (
    SELECT client_id, product_id, count(*) AS event_count
    FROM loaded_events JOIN build_user_devices USING (user_id)
    WHERE event_type IN ('view', 'purchase')
    GROUP BY client_id, product_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY event_count DESC, product_id NULLS LAST) <= 5
)
JOIN product_documents USING (product_id)
WHERE category_id IS NOT NULL
