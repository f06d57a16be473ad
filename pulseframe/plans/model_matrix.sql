-- Per label, complete training rows with the label and the feature list in
-- ascending feature-name order, in DuckDB SQL.
SELECT user_id, recovery_date, 'recovery_score' AS label, CAST(recovery_score AS DOUBLE) AS y,
       [CAST(acute_chronic_strain AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(disturbance_count AS DOUBLE), CAST(light_sleep_time AS DOUBLE), CAST(na_acr AS DOUBLE), CAST(na_workout AS DOUBLE), CAST(rem_sleep_time AS DOUBLE), CAST(respiratory_rate AS DOUBLE), CAST(sleep_cycle_count AS DOUBLE), CAST(sleep_start_time AS DOUBLE), CAST(slow_wave_sleep_time AS DOUBLE), CAST(w_hrv_milli AS DOUBLE), CAST(w_light_sleep_time AS DOUBLE), CAST(w_recovery_score AS DOUBLE), CAST(w_rem_sleep_time AS DOUBLE), CAST(w_resting_heart_rate AS DOUBLE), CAST(w_sleep_start_time_sd AS DOUBLE), CAST(w_slow_wave_sleep_time AS DOUBLE), CAST(w_strain AS DOUBLE), CAST(week_of_year AS DOUBLE), CAST(y_avg_heart_rate AS DOUBLE), CAST(y_disturbance_count AS DOUBLE), CAST(y_kilojoule AS DOUBLE), CAST(y_light_sleep_time AS DOUBLE), CAST(y_max_heart_rate AS DOUBLE), CAST(y_rem_sleep_time AS DOUBLE), CAST(y_respiratory_rate AS DOUBLE), CAST(y_sleep_consistency_perc AS DOUBLE), CAST(y_sleep_cycle_count AS DOUBLE), CAST(y_sleep_efficiency_perc AS DOUBLE), CAST(y_sleep_performance_perc AS DOUBLE), CAST(y_slow_wave_sleep_time AS DOUBLE), CAST(y_strain AS DOUBLE), CAST(y_total_sleep_time AS DOUBLE), CAST(y_workout_kilojoule AS DOUBLE), CAST(y_workout_max_heart_rate AS DOUBLE), CAST(y_workout_start_time AS DOUBLE), CAST(y_zone_five AS DOUBLE), CAST(y_zone_four AS DOUBLE), CAST(y_zone_one AS DOUBLE), CAST(y_zone_thee AS DOUBLE), CAST(y_zone_two AS DOUBLE)] AS features
FROM training_table
WHERE recovery_score IS NOT NULL AND acute_chronic_strain IS NOT NULL AND day_of_week IS NOT NULL AND disturbance_count IS NOT NULL AND light_sleep_time IS NOT NULL AND na_acr IS NOT NULL AND na_workout IS NOT NULL AND rem_sleep_time IS NOT NULL AND respiratory_rate IS NOT NULL AND sleep_cycle_count IS NOT NULL AND sleep_start_time IS NOT NULL AND slow_wave_sleep_time IS NOT NULL AND w_hrv_milli IS NOT NULL AND w_light_sleep_time IS NOT NULL AND w_recovery_score IS NOT NULL AND w_rem_sleep_time IS NOT NULL AND w_resting_heart_rate IS NOT NULL AND w_sleep_start_time_sd IS NOT NULL AND w_slow_wave_sleep_time IS NOT NULL AND w_strain IS NOT NULL AND week_of_year IS NOT NULL AND y_avg_heart_rate IS NOT NULL AND y_disturbance_count IS NOT NULL AND y_kilojoule IS NOT NULL AND y_light_sleep_time IS NOT NULL AND y_max_heart_rate IS NOT NULL AND y_rem_sleep_time IS NOT NULL AND y_respiratory_rate IS NOT NULL AND y_sleep_consistency_perc IS NOT NULL AND y_sleep_cycle_count IS NOT NULL AND y_sleep_efficiency_perc IS NOT NULL AND y_sleep_performance_perc IS NOT NULL AND y_slow_wave_sleep_time IS NOT NULL AND y_strain IS NOT NULL AND y_total_sleep_time IS NOT NULL AND y_workout_kilojoule IS NOT NULL AND y_workout_max_heart_rate IS NOT NULL AND y_workout_start_time IS NOT NULL AND y_zone_five IS NOT NULL AND y_zone_four IS NOT NULL AND y_zone_one IS NOT NULL AND y_zone_thee IS NOT NULL AND y_zone_two IS NOT NULL
UNION ALL
SELECT user_id, recovery_date, 'workout_strain' AS label, CAST(workout_strain AS DOUBLE) AS y,
       [CAST(acute_chronic_strain AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(disturbance_count AS DOUBLE), CAST(hrv_milli AS DOUBLE), CAST(light_sleep_time AS DOUBLE), CAST(recovery_score AS DOUBLE), CAST(rem_sleep_time AS DOUBLE), CAST(respiratory_rate AS DOUBLE), CAST(sleep_cycle_count AS DOUBLE), CAST(sleep_start_time AS DOUBLE), CAST(slow_wave_sleep_time AS DOUBLE), CAST(w_hrv_milli AS DOUBLE), CAST(w_light_sleep_time AS DOUBLE), CAST(w_recovery_score AS DOUBLE), CAST(w_rem_sleep_time AS DOUBLE), CAST(w_resting_heart_rate AS DOUBLE), CAST(w_sleep_start_time_sd AS DOUBLE), CAST(w_slow_wave_sleep_time AS DOUBLE), CAST(w_strain AS DOUBLE), CAST(y_avg_heart_rate AS DOUBLE), CAST(y_disturbance_count AS DOUBLE), CAST(y_kilojoule AS DOUBLE), CAST(y_light_sleep_time AS DOUBLE), CAST(y_max_heart_rate AS DOUBLE), CAST(y_rem_sleep_time AS DOUBLE), CAST(y_respiratory_rate AS DOUBLE), CAST(y_sleep_consistency_perc AS DOUBLE), CAST(y_sleep_cycle_count AS DOUBLE), CAST(y_sleep_efficiency_perc AS DOUBLE), CAST(y_sleep_performance_perc AS DOUBLE), CAST(y_slow_wave_sleep_time AS DOUBLE), CAST(y_strain AS DOUBLE), CAST(y_total_sleep_time AS DOUBLE), CAST(y_workout_kilojoule AS DOUBLE), CAST(y_workout_max_heart_rate AS DOUBLE), CAST(y_workout_start_time AS DOUBLE), CAST(y_zone_five AS DOUBLE), CAST(y_zone_four AS DOUBLE), CAST(y_zone_one AS DOUBLE), CAST(y_zone_thee AS DOUBLE), CAST(y_zone_two AS DOUBLE)] AS features
FROM training_table
WHERE workout_strain IS NOT NULL AND acute_chronic_strain IS NOT NULL AND day_of_week IS NOT NULL AND disturbance_count IS NOT NULL AND hrv_milli IS NOT NULL AND light_sleep_time IS NOT NULL AND recovery_score IS NOT NULL AND rem_sleep_time IS NOT NULL AND respiratory_rate IS NOT NULL AND sleep_cycle_count IS NOT NULL AND sleep_start_time IS NOT NULL AND slow_wave_sleep_time IS NOT NULL AND w_hrv_milli IS NOT NULL AND w_light_sleep_time IS NOT NULL AND w_recovery_score IS NOT NULL AND w_rem_sleep_time IS NOT NULL AND w_resting_heart_rate IS NOT NULL AND w_sleep_start_time_sd IS NOT NULL AND w_slow_wave_sleep_time IS NOT NULL AND w_strain IS NOT NULL AND y_avg_heart_rate IS NOT NULL AND y_disturbance_count IS NOT NULL AND y_kilojoule IS NOT NULL AND y_light_sleep_time IS NOT NULL AND y_max_heart_rate IS NOT NULL AND y_rem_sleep_time IS NOT NULL AND y_respiratory_rate IS NOT NULL AND y_sleep_consistency_perc IS NOT NULL AND y_sleep_cycle_count IS NOT NULL AND y_sleep_efficiency_perc IS NOT NULL AND y_sleep_performance_perc IS NOT NULL AND y_slow_wave_sleep_time IS NOT NULL AND y_strain IS NOT NULL AND y_total_sleep_time IS NOT NULL AND y_workout_kilojoule IS NOT NULL AND y_workout_max_heart_rate IS NOT NULL AND y_workout_start_time IS NOT NULL AND y_zone_five IS NOT NULL AND y_zone_four IS NOT NULL AND y_zone_one IS NOT NULL AND y_zone_thee IS NOT NULL AND y_zone_two IS NOT NULL
UNION ALL
SELECT user_id, recovery_date, 'hrv_milli' AS label, CAST(hrv_milli AS DOUBLE) AS y,
       [CAST(acute_chronic_strain AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(na_acr AS DOUBLE), CAST(na_workout AS DOUBLE), CAST(sleep_start_time AS DOUBLE), CAST(w_hrv_milli AS DOUBLE), CAST(w_light_sleep_time AS DOUBLE), CAST(w_recovery_score AS DOUBLE), CAST(w_rem_sleep_time AS DOUBLE), CAST(w_resting_heart_rate AS DOUBLE), CAST(w_sleep_start_time_sd AS DOUBLE), CAST(w_slow_wave_sleep_time AS DOUBLE), CAST(w_strain AS DOUBLE), CAST(week_of_year AS DOUBLE), CAST(y_avg_heart_rate AS DOUBLE), CAST(y_disturbance_count AS DOUBLE), CAST(y_kilojoule AS DOUBLE), CAST(y_light_sleep_time AS DOUBLE), CAST(y_max_heart_rate AS DOUBLE), CAST(y_rem_sleep_time AS DOUBLE), CAST(y_respiratory_rate AS DOUBLE), CAST(y_sleep_consistency_perc AS DOUBLE), CAST(y_sleep_cycle_count AS DOUBLE), CAST(y_sleep_efficiency_perc AS DOUBLE), CAST(y_sleep_performance_perc AS DOUBLE), CAST(y_slow_wave_sleep_time AS DOUBLE), CAST(y_strain AS DOUBLE), CAST(y_total_sleep_time AS DOUBLE), CAST(y_workout_kilojoule AS DOUBLE), CAST(y_workout_max_heart_rate AS DOUBLE), CAST(y_workout_start_time AS DOUBLE), CAST(y_zone_five AS DOUBLE), CAST(y_zone_four AS DOUBLE), CAST(y_zone_one AS DOUBLE), CAST(y_zone_thee AS DOUBLE), CAST(y_zone_two AS DOUBLE)] AS features
FROM training_table
WHERE hrv_milli IS NOT NULL AND acute_chronic_strain IS NOT NULL AND day_of_week IS NOT NULL AND na_acr IS NOT NULL AND na_workout IS NOT NULL AND sleep_start_time IS NOT NULL AND w_hrv_milli IS NOT NULL AND w_light_sleep_time IS NOT NULL AND w_recovery_score IS NOT NULL AND w_rem_sleep_time IS NOT NULL AND w_resting_heart_rate IS NOT NULL AND w_sleep_start_time_sd IS NOT NULL AND w_slow_wave_sleep_time IS NOT NULL AND w_strain IS NOT NULL AND week_of_year IS NOT NULL AND y_avg_heart_rate IS NOT NULL AND y_disturbance_count IS NOT NULL AND y_kilojoule IS NOT NULL AND y_light_sleep_time IS NOT NULL AND y_max_heart_rate IS NOT NULL AND y_rem_sleep_time IS NOT NULL AND y_respiratory_rate IS NOT NULL AND y_sleep_consistency_perc IS NOT NULL AND y_sleep_cycle_count IS NOT NULL AND y_sleep_efficiency_perc IS NOT NULL AND y_sleep_performance_perc IS NOT NULL AND y_slow_wave_sleep_time IS NOT NULL AND y_strain IS NOT NULL AND y_total_sleep_time IS NOT NULL AND y_workout_kilojoule IS NOT NULL AND y_workout_max_heart_rate IS NOT NULL AND y_workout_start_time IS NOT NULL AND y_zone_five IS NOT NULL AND y_zone_four IS NOT NULL AND y_zone_one IS NOT NULL AND y_zone_thee IS NOT NULL AND y_zone_two IS NOT NULL
