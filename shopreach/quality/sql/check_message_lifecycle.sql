WITH steps AS (
    SELECT row_ord, step, happened FROM message_rows UNPIVOT (happened FOR step IN (COLUMNS('_at$')))
)
SELECT
    rules.step,
    rules.preceding_step,
    count(own.happened) AS row_count,
    count(own.happened) - count(earlier.happened) AS without_preceding,
    count(*) FILTER (own.happened < earlier.happened) AS before_preceding
FROM (
    VALUES
        ('opened_first_time_at', 'sent_at'),
        ('opened_last_time_at', 'opened_first_time_at'),
        ('clicked_first_time_at', 'opened_first_time_at'),
        ('clicked_last_time_at', 'clicked_first_time_at'),
        ('unsubscribed_at', 'sent_at'),
        ('hard_bounced_at', 'sent_at'),
        ('soft_bounced_at', 'sent_at'),
        ('complained_at', 'sent_at'),
        ('blocked_at', 'sent_at'),
        ('purchased_at', 'sent_at')
) rules (step, preceding_step)
LEFT JOIN steps own ON own.step = rules.step
LEFT JOIN steps earlier ON earlier.step = rules.preceding_step AND earlier.row_ord = own.row_ord
GROUP BY rules.step, rules.preceding_step
