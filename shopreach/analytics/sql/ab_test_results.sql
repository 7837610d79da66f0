WITH carried AS (
    SELECT message_id, first(nullif(variant, '') ORDER BY row_ord) AS variant FROM message_variants GROUP BY message_id
), remaining AS (
    SELECT * FROM first_messages JOIN carried USING (message_id)
    WHERE user_id IS NOT NULL AND variant IS NOT NULL
    QUALIFY count(DISTINCT variant) OVER (PARTITION BY campaign_type_id, user_id) = 1
), metrics AS (
    SELECT unnest(['opened_first_time_at', 'clicked_first_time_at', 'purchased_at']) AS metric, unnest([1, 2, 3]) AS n
), ranked AS (
    SELECT
        campaign_type_id, metric, variant, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER ([opened_first_time_at, clicked_first_time_at, purchased_at][n] IS NOT NULL)
            AS responders,
        responders / users AS rate,
        row_number() OVER (PARTITION BY campaign_type_id, metric ORDER BY rate DESC, variant) AS place,
        count(*) OVER (PARTITION BY campaign_type_id, metric) AS variants
    FROM remaining, metrics
    GROUP BY campaign_type_id, metric, variant
), compared AS (
    SELECT
        campaign_type_id, metric, coalesce(a.variants, 0) AS variants,
        a.variant AS best_variant, a.users AS best_users, a.rate AS best_rate,
        b.variant AS second_variant, b.users AS second_users, b.rate AS second_rate,
        (a.responders + b.responders) / (a.users + b.users) AS p,
        (a.rate - b.rate) / nullif(sqrt(p * (1 - p) * (1 / a.users + 1 / b.users)), 0) AS z_score,
        coalesce(z_score > 1.96 AND a.users >= 30 AND b.users >= 30, false) AS significant
    FROM campaign_vertices CROSS JOIN metrics
    LEFT JOIN (SELECT * FROM ranked WHERE place = 1) a USING (campaign_type_id, metric)
    LEFT JOIN (SELECT * FROM ranked WHERE place = 2) b USING (campaign_type_id, metric)
    WHERE ab_test
)
SELECT * EXCLUDE (p) FROM compared
