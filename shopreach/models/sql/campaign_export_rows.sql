-- Every row of the first and of the later campaign export, typed.
SELECT
    is_update,
    row_ord,
    nullif(campaign_type, '') || '_' || id AS campaign_type_id,
    id AS campaign_id,
    nullif(campaign_type, '') AS campaign_type,
    nullif(channel, '') AS channel,
    nullif(topic, '') AS topic,
    TRY_CAST(as_whole(position) AS INTEGER) AS position,
    as_time(started_at) AS started_at,
    as_time(finished_at) AS finished_at,
    as_whole(total_count) AS total_count,
    as_flag(ab_test) AS ab_test,
    as_flag(warmup_mode) AS warmup_mode,
    as_number(hour_limit) AS hour_limit,
    as_flag(is_test) AS is_test,
    as_whole(subject_length) AS subject_length,
    as_flag(subject_with_personalization) AS subject_with_personalization,
    as_flag(subject_with_deadline) AS subject_with_deadline,
    as_flag(subject_with_emoji) AS subject_with_emoji,
    as_flag(subject_with_bonuses) AS subject_with_bonuses,
    as_flag(subject_with_discount) AS subject_with_discount,
    as_flag(subject_with_saleout) AS subject_with_saleout
FROM (SELECT false AS is_update, * FROM raw_campaigns UNION ALL SELECT true, * FROM campaign_updates)
