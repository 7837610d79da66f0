-- The true numbers that the reach sketches estimate.
SELECT campaign_type_id, grain, period_start, count(*) AS message_rows, count(DISTINCT user_id) AS users
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'all']) AS grain,
        unnest([sent_at::DATE, date_trunc('month', sent_at)::DATE, NULL]) AS period_start
    FROM message_rows
    WHERE campaign_type_id IS NOT NULL AND user_id IS NOT NULL AND sent_at IS NOT NULL
)
GROUP BY ALL
