SELECT
    campaign_type || '_' || campaign_id AS campaign_type_id,
    max(users_received) FILTER (model = 'relational') AS relational_received,
    max(users_purchased) FILTER (model = 'relational') AS relational_purchased,
    max(users_received) FILTER (model = 'document') AS document_received,
    max(users_purchased) FILTER (model = 'document') AS document_purchased,
    max(users_received) FILTER (model = 'graph') AS graph_received,
    max(users_purchased) FILTER (model = 'graph') AS graph_purchased,
    document_received IS NOT DISTINCT FROM relational_received
        AND document_purchased IS NOT DISTINCT FROM relational_purchased AS document_agrees,
    graph_received IS NOT DISTINCT FROM relational_received
        AND graph_purchased IS NOT DISTINCT FROM relational_purchased AS graph_agrees
FROM (
    SELECT 'relational' AS model, * FROM campaign_conversion
    UNION ALL SELECT 'document', * FROM campaign_conversion_by_client
    UNION ALL SELECT 'graph', * FROM campaign_conversion_graph
)
GROUP BY campaign_type, campaign_id
