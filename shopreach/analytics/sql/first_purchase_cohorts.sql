WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT
            user_of(client_id) AS user_id,
            date_trunc('month', min(as_time(first_purchase_date)))::DATE AS cohort_month
        FROM raw_first_purchase
        GROUP BY ALL
    )
    WHERE user_id IS NOT NULL AND cohort_month IS NOT NULL
), activity AS (
    SELECT
        cohort_month, date_diff('month', cohort_month, event_time::DATE) AS months_since, cohort_users, user_id, price
    FROM members
    JOIN event_rows USING (user_id)
    WHERE event_type = 'purchase' AND event_time >= cohort_month
    UNION ALL
    SELECT cohort_month, 0, cohort_users, NULL, NULL FROM members
)
SELECT
    cohort_month,
    CAST(months_since AS INTEGER) AS months_since,
    cohort_users,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(price), 0) AS revenue,
    buyers / cohort_users AS retention
FROM activity
GROUP BY cohort_month, months_since, cohort_users
