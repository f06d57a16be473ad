-- Daily facts over current record versions, in DuckDB SQL: each recovery with
-- its main sleep, its cycle, and every main sleep and cycle created on the
-- previous local (America/Chicago) day.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn
        FROM recoveries) WHERE rn = 1
), s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM sleeps) WHERE rn = 1
), c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM cycles) WHERE rn = 1
), rl AS (
    SELECT *, CAST(timezone('America/Chicago', created_at) AS DATE) AS local_day FROM r
), sl AS (
    SELECT *, CAST(timezone('America/Chicago', created_at) AS DATE) AS local_day,
           timezone('America/Chicago', "start") AS local_start
    FROM s WHERE nap = FALSE
), cl AS (
    SELECT *, CAST(timezone('America/Chicago', created_at) AS DATE) AS local_day FROM c
)
SELECT
    r.user_id,
    r.cycle_id,
    r.sleep_id,
    CAST(timezone('UTC', r.created_at) AS DATE) AS recovery_date,
    CAST(floor((dayofyear(r.local_day) + 7 - (dayofweek(r.local_day) + 1)) / 7) AS INTEGER) AS week_of_year,
    CAST(dayofweek(r.local_day) + 1 AS INTEGER) AS day_of_week,
    r.score_state,
    r.score.recovery_score AS recovery_score,
    r.score.resting_heart_rate AS resting_heart_rate,
    r.score.hrv_rmssd_milli AS hrv_milli,
    r.score.spo2_percentage AS spo2_perc,
    r.score.skin_temp_celsius AS skin_temp_celsius,
    s.score_state AS sleep_score_state,
    s."start" AS sleep_start,
    s."end" AS sleep_end,
    CAST(CASE WHEN hour(s.local_start) < 12 THEN hour(s.local_start) + 24 ELSE hour(s.local_start) END
         + minute(s.local_start) / 60 AS DOUBLE) AS sleep_start_time,
    s.score.stage_summary.total_in_bed_time_milli AS in_bed_time,
    s.score.stage_summary.total_no_data_time_milli AS no_data_time,
    s.score.stage_summary.total_light_sleep_time_milli AS light_sleep_time,
    s.score.stage_summary.total_slow_wave_sleep_time_milli AS slow_wave_sleep_time,
    s.score.stage_summary.total_rem_sleep_time_milli AS rem_sleep_time,
    s.score.stage_summary.sleep_cycle_count AS sleep_cycle_count,
    s.score.stage_summary.disturbance_count AS disturbance_count,
    s.score.sleep_needed.baseline_milli AS sleep_need,
    s.score.sleep_needed.need_from_sleep_debt_milli AS sleep_need_from_debt,
    s.score.sleep_needed.need_from_recent_strain_milli AS sleep_need_from_strain,
    s.score.respiratory_rate AS respiratory_rate,
    s.score.sleep_performance_percentage AS sleep_performance_perc,
    s.score.sleep_consistency_percentage AS sleep_consistency_perc,
    s.score.sleep_efficiency_percentage AS sleep_efficiency_perc,
    CAST(NULL AS VARCHAR) AS sleep_score,
    c.score.average_heart_rate AS avg_heart_rate,
    c.score.max_heart_rate AS max_heart_rate,
    c.score.kilojoule AS kilojoule,
    c.score.strain AS strain,
    sy.score_state AS y_score_state,
    sy.score.stage_summary.total_in_bed_time_milli AS y_in_bed_time,
    sy.score.stage_summary.total_no_data_time_milli AS y_no_data_time,
    sy.score.stage_summary.total_light_sleep_time_milli AS y_light_sleep_time,
    sy.score.stage_summary.total_slow_wave_sleep_time_milli AS y_slow_wave_sleep_time,
    sy.score.stage_summary.total_rem_sleep_time_milli AS y_rem_sleep_time,
    sy.score.stage_summary.sleep_cycle_count AS y_sleep_cycle_count,
    sy.score.stage_summary.disturbance_count AS y_disturbance_count,
    sy.score.sleep_needed.baseline_milli AS y_sleep_need,
    sy.score.sleep_needed.need_from_sleep_debt_milli AS y_sleep_need_from_debt,
    sy.score.sleep_needed.need_from_recent_strain_milli AS y_sleep_need_from_strain,
    sy.score.respiratory_rate AS y_respiratory_rate,
    sy.score.sleep_performance_percentage AS y_sleep_performance_perc,
    sy.score.sleep_consistency_percentage AS y_sleep_consistency_perc,
    sy.score.sleep_efficiency_percentage AS y_sleep_efficiency_perc,
    CAST(NULL AS VARCHAR) AS y_sleep_score,
    cy.score.average_heart_rate AS y_avg_heart_rate,
    cy.score.max_heart_rate AS y_max_heart_rate,
    cy.score.kilojoule AS y_kilojoule,
    cy.score.strain AS y_strain
FROM rl AS r
JOIN sl AS s ON s.user_id = r.user_id AND s.id = r.sleep_id
LEFT JOIN cl AS c ON c.user_id = r.user_id AND c.id = r.cycle_id
JOIN sl AS sy ON sy.user_id = r.user_id AND sy.local_day = r.local_day - INTERVAL 1 DAY
LEFT JOIN cl AS cy ON cy.user_id = r.user_id AND cy.local_day = r.local_day - INTERVAL 1 DAY
