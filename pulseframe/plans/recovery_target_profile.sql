-- Sleep and previous-day strain behind each recovery band.
WITH recovery AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS version FROM recoveries
    ) WHERE version = 1
), sleep AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS version FROM sleeps
    ) WHERE version = 1
), cycle AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS version FROM cycles
    ) WHERE version = 1
), strain AS (
    SELECT user_id, CAST(created_at AT TIME ZONE 'America/Chicago' AS DATE) AS day, score.strain AS strain
    FROM cycle QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY id) = 1
)
SELECT r.user_id,
    CASE WHEN r.score.recovery_score <= 33 THEN 'red' WHEN r.score.recovery_score <= 67 THEN 'yellow' ELSE 'green' END AS band,
    count(*) AS nights,
    median(s.score.stage_summary.total_light_sleep_time_milli + s.score.stage_summary.total_slow_wave_sleep_time_milli
        + s.score.stage_summary.total_rem_sleep_time_milli) / 3600000 AS median_sleep_hours,
    median(strain.strain) AS median_prior_strain
FROM recovery r
LEFT JOIN sleep s ON s.user_id = r.user_id AND s.id = r.sleep_id AND s.nap = false
LEFT JOIN strain ON strain.user_id = r.user_id
    AND strain.day = CAST(r.created_at AT TIME ZONE 'America/Chicago' AS DATE) - 1
WHERE r.score.recovery_score IS NOT NULL AND NOT isnan(r.score.recovery_score)
GROUP BY ALL
