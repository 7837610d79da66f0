-- The true numbers that the topic sketches estimate.
WITH audiences AS (
    SELECT topic, list(DISTINCT user_id) AS users
    FROM message_rows
    JOIN first_campaigns USING (campaign_type_id)
    WHERE user_id IS NOT NULL
    GROUP BY topic
)
SELECT
    a.topic AS topic_a,
    b.topic AS topic_b,
    len(list_intersect(a.users, b.users)) AS in_both,
    len(list_distinct(a.users || b.users)) AS in_either
FROM audiences a
JOIN audiences b ON a.topic < b.topic
