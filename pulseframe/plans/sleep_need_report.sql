-- Sleep obtained against sleep needed per user and week from Sunday.
WITH sleep AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS version FROM sleeps
    ) WHERE version = 1
), counted AS (
    SELECT user_id, id, created_at,
        CAST(created_at AT TIME ZONE 'America/Chicago' AS DATE) AS day,
        score.stage_summary.total_light_sleep_time_milli + score.stage_summary.total_slow_wave_sleep_time_milli
            + score.stage_summary.total_rem_sleep_time_milli AS obtained,
        score.sleep_needed.baseline_milli AS baseline, score.sleep_needed.need_from_sleep_debt_milli AS debt,
        score.sleep_needed.need_from_recent_strain_milli AS strain, score.sleep_needed.need_from_recent_nap_milli AS nap
    FROM sleep WHERE nap = false
), days AS (
    SELECT *, sum(obtained) OVER (PARTITION BY user_id, day) AS slept,
        row_number() OVER (PARTITION BY user_id, day ORDER BY created_at, id) AS nth
    FROM counted WHERE obtained + baseline + debt + strain + nap IS NOT NULL
)
SELECT user_id, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start, count(*) AS nights,
    sum(slept) / 3600000 AS obtained_hours, sum(baseline) / 3600000 AS baseline_hours, sum(debt) / 3600000 AS debt_hours,
    sum(strain) / 3600000 AS strain_hours, sum(nap) / 3600000 AS nap_hours,
    sum(baseline + debt + strain + nap) / 3600000 AS needed_hours,
    sum(slept - baseline - debt - strain - nap) / 3600000 AS balance_hours
FROM days WHERE nth = 1 GROUP BY ALL
