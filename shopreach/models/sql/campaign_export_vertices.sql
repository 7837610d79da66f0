-- One vertex per key of each campaign export. Of several versions, the one that first appears latest wins.
WITH bulk_versions AS (
    SELECT
        is_update, campaign_type_id, started_at, finished_at, total_count, ab_test, warmup_mode, hour_limit, is_test,
        min(row_ord) AS appeared
    FROM campaign_export_rows
    WHERE campaign_type = 'bulk'
    GROUP BY ALL
), bulk AS (
    SELECT * EXCLUDE (appeared) REPLACE (
        coalesce(ab_test, false) AS ab_test,
        coalesce(warmup_mode, false) AS warmup_mode,
        coalesce(is_test, false) AS is_test
    )
    FROM bulk_versions
    QUALIFY appeared = max(appeared) OVER (PARTITION BY is_update, campaign_type_id)
), subject_versions AS (
    SELECT is_update, campaign_type_id, COLUMNS('^subject_'), min(row_ord) AS appeared
    FROM campaign_export_rows
    GROUP BY ALL
), subject AS (
    SELECT
        is_update,
        campaign_type_id,
        subject_length,
        coalesce(subject_with_personalization, false) AS subject_with_personalization,
        coalesce(subject_with_deadline, false) AS subject_with_deadline,
        coalesce(subject_with_emoji, false) AS subject_with_emoji,
        coalesce(subject_with_bonuses, false) AS subject_with_bonuses,
        coalesce(subject_with_discount, false) AS subject_with_discount,
        coalesce(subject_with_saleout, false) AS subject_with_saleout
    FROM subject_versions
    QUALIFY appeared = max(appeared) OVER (PARTITION BY is_update, campaign_type_id)
), first_versions AS (
    SELECT is_update, campaign_type_id, campaign_id, campaign_type, channel, topic, position
    FROM campaign_export_rows
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY is_update, campaign_type_id)
)
SELECT *
FROM first_versions
LEFT JOIN bulk USING (is_update, campaign_type_id)
JOIN subject USING (is_update, campaign_type_id)
