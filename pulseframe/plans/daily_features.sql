-- The daily feature table in DuckDB SQL: daily facts, sleep totals, trailing
-- statistics over the pinned row order, the first row of each recovery date, and
-- the first workout of the day and of the day before.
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
),
facts AS (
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
    cy.score.strain AS y_strain,
    r.created_at AS r_created_at,
    sy.id AS y_sleep_id,
    cy.id AS y_cycle_id
    FROM rl AS r
JOIN sl AS s ON s.user_id = r.user_id AND s.id = r.sleep_id
LEFT JOIN cl AS c ON c.user_id = r.user_id AND c.id = r.cycle_id
JOIN sl AS sy ON sy.user_id = r.user_id AND sy.local_day = r.local_day - INTERVAL 1 DAY
LEFT JOIN cl AS cy ON cy.user_id = r.user_id AND cy.local_day = r.local_day - INTERVAL 1 DAY
), rolled AS (
    SELECT *,
           slow_wave_sleep_time + light_sleep_time + rem_sleep_time AS total_sleep_time,
           y_slow_wave_sleep_time + y_light_sleep_time + y_rem_sleep_time AS y_total_sleep_time,
           CASE WHEN count(y_strain) OVER w30 >= 14 AND avg(y_strain) OVER w30 <> 0
                THEN avg(y_strain) OVER w7 / avg(y_strain) OVER w30 END AS acute_chronic_strain,
           CASE WHEN count(y_strain) OVER w7 >= 5 THEN avg(y_strain) OVER w7 END AS w_strain,
           CASE WHEN count(y_rem_sleep_time) OVER w7 >= 5 THEN avg(y_rem_sleep_time) OVER w7 END AS w_rtotal_sleep_time,
           CASE WHEN count(sleep_start_time) OVER wl >= 5 THEN stddev_samp(sleep_start_time) OVER wl END AS w_sleep_start_time_sd,
           CASE WHEN count(y_slow_wave_sleep_time) OVER w7 >= 5 THEN avg(y_slow_wave_sleep_time) OVER w7 END AS w_slow_wave_sleep_time,
           CASE WHEN count(y_light_sleep_time) OVER w7 >= 5 THEN avg(y_light_sleep_time) OVER w7 END AS w_light_sleep_time,
           CASE WHEN count(y_rem_sleep_time) OVER w7 >= 5 THEN avg(y_rem_sleep_time) OVER w7 END AS w_rem_sleep_time,
           CASE WHEN count(recovery_score) OVER wl >= 5 THEN avg(recovery_score) OVER wl END AS w_recovery_score,
           CASE WHEN count(hrv_milli) OVER wl >= 5 THEN avg(hrv_milli) OVER wl END AS w_hrv_milli,
           CASE WHEN count(resting_heart_rate) OVER wl >= 5 THEN avg(resting_heart_rate) OVER wl END AS w_resting_heart_rate,
           row_number() OVER (PARTITION BY user_id, recovery_date ORDER BY r_created_at, cycle_id, y_sleep_id, y_cycle_id NULLS LAST) AS day_rank
    FROM facts
    WINDOW w7 AS (PARTITION BY user_id ORDER BY r_created_at, cycle_id, y_sleep_id, y_cycle_id NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY user_id ORDER BY r_created_at, cycle_id, y_sleep_id, y_cycle_id NULLS LAST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           wl AS (PARTITION BY user_id ORDER BY r_created_at, cycle_id, y_sleep_id, y_cycle_id NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), wk AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM workouts) WHERE rn = 1
), ws AS (
    SELECT user_id,
       created_at,
       CAST(timezone('UTC', created_at) AS DATE) AS workout_date,
       CAST(timezone('UTC', created_at) AS DATE) + 1 AS tomorrow,
       max(score.strain) AS workout_strain,
       max(score.average_heart_rate) AS workout_average_heart_rate,
       max(score.max_heart_rate) AS workout_max_heart_rate,
       max(score.kilojoule) AS workout_kilojoule,
       max(score.percent_recorded) AS percent_recorded,
       max(score.zone_duration.zone_one_milli) AS zone_one,
       max(score.zone_duration.zone_two_milli) AS zone_two,
       max(score.zone_duration.zone_three_milli) AS zone_thee,
       max(score.zone_duration.zone_four_milli) AS zone_four,
       max(score.zone_duration.zone_five_milli) AS zone_five,
       CAST(hour(timezone('America/Chicago', created_at))
            + minute(timezone('America/Chicago', created_at)) / 60 AS DOUBLE) AS workout_start_time
FROM wk
GROUP BY user_id, created_at
), wd AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, workout_date ORDER BY created_at) AS rn FROM ws)
    WHERE rn = 1
)
SELECT
    f.user_id,
    f.cycle_id,
    f.sleep_id,
    f.recovery_date,
    f.week_of_year,
    f.day_of_week,
    f.score_state,
    f.recovery_score,
    f.resting_heart_rate,
    f.hrv_milli,
    f.spo2_perc,
    f.skin_temp_celsius,
    f.sleep_score_state,
    f.sleep_start,
    f.sleep_end,
    f.sleep_start_time,
    f.in_bed_time,
    f.no_data_time,
    f.light_sleep_time,
    f.slow_wave_sleep_time,
    f.rem_sleep_time,
    f.sleep_cycle_count,
    f.disturbance_count,
    f.sleep_need,
    f.sleep_need_from_debt,
    f.sleep_need_from_strain,
    f.respiratory_rate,
    f.sleep_performance_perc,
    f.sleep_consistency_perc,
    f.sleep_efficiency_perc,
    f.sleep_score,
    f.avg_heart_rate,
    f.max_heart_rate,
    f.kilojoule,
    f.strain,
    f.y_score_state,
    f.y_in_bed_time,
    f.y_no_data_time,
    f.y_light_sleep_time,
    f.y_slow_wave_sleep_time,
    f.y_rem_sleep_time,
    f.y_sleep_cycle_count,
    f.y_disturbance_count,
    f.y_sleep_need,
    f.y_sleep_need_from_debt,
    f.y_sleep_need_from_strain,
    f.y_respiratory_rate,
    f.y_sleep_performance_perc,
    f.y_sleep_consistency_perc,
    f.y_sleep_efficiency_perc,
    f.y_sleep_score,
    f.y_avg_heart_rate,
    f.y_max_heart_rate,
    f.y_kilojoule,
    f.y_strain,
    f.total_sleep_time,
    f.y_total_sleep_time,
    f.acute_chronic_strain,
    f.w_strain,
    f.w_rtotal_sleep_time,
    f.w_sleep_start_time_sd,
    f.w_slow_wave_sleep_time,
    f.w_light_sleep_time,
    f.w_rem_sleep_time,
    f.w_recovery_score,
    f.w_hrv_milli,
    f.w_resting_heart_rate,
    wd.workout_strain,
    wd.workout_average_heart_rate,
    wd.workout_max_heart_rate,
    wd.workout_kilojoule,
    wd.percent_recorded,
    wd.zone_one,
    wd.zone_two,
    wd.zone_thee,
    wd.zone_four,
    wd.zone_five,
    wd.workout_start_time,
    wd.workout_date,
    wy.workout_strain AS y_workout_strain,
    wy.workout_average_heart_rate AS y_workout_average_heart_rate,
    wy.workout_max_heart_rate AS y_workout_max_heart_rate,
    wy.workout_kilojoule AS y_workout_kilojoule,
    wy.percent_recorded AS y_percent_recorded,
    wy.zone_one AS y_zone_one,
    wy.zone_two AS y_zone_two,
    wy.zone_thee AS y_zone_thee,
    wy.zone_four AS y_zone_four,
    wy.zone_five AS y_zone_five,
    wy.workout_start_time AS y_workout_start_time,
    wy.tomorrow AS y_tomorrow
FROM rolled AS f
LEFT JOIN wd ON wd.user_id = f.user_id AND wd.workout_date = f.recovery_date
LEFT JOIN wd AS wy ON wy.user_id = f.user_id AND wy.tomorrow = f.recovery_date
WHERE f.day_rank = 1
