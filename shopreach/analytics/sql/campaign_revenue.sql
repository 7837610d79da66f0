SELECT campaign_type_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0) AS revenue
FROM purchase_attribution
GROUP BY campaign_type_id
