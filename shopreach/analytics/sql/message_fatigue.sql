SELECT
    prior_messages,
    count(*) AS messages,
    count(DISTINCT user_id) AS users,
    count(opened_first_time_at) AS opened,
    count(purchased_at) AS purchased,
    count(unsubscribed_at) AS unsubscribed
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY user_id ORDER BY sent_at RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS prior_messages
    FROM first_messages
    WHERE user_id IS NOT NULL AND sent_at IS NOT NULL
)
GROUP BY prior_messages
