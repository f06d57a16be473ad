-- Serving table in DuckDB SQL: missing flags, user-weekday minimum and median fills.
SELECT
    user_id,
    cycle_id,
    sleep_id,
    recovery_date,
    week_of_year,
    day_of_week,
    score_state,
    recovery_score,
    resting_heart_rate,
    hrv_milli,
    spo2_perc,
    skin_temp_celsius,
    sleep_score_state,
    sleep_start,
    sleep_end,
    sleep_start_time,
    in_bed_time,
    no_data_time,
    light_sleep_time,
    slow_wave_sleep_time,
    rem_sleep_time,
    sleep_cycle_count,
    disturbance_count,
    sleep_need,
    sleep_need_from_debt,
    sleep_need_from_strain,
    respiratory_rate,
    sleep_performance_perc,
    sleep_consistency_perc,
    sleep_efficiency_perc,
    sleep_score,
    avg_heart_rate,
    max_heart_rate,
    kilojoule,
    strain,
    y_score_state,
    CAST(coalesce(y_in_bed_time, median(y_in_bed_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_in_bed_time,
    CAST(coalesce(y_no_data_time, median(y_no_data_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_no_data_time,
    CAST(coalesce(y_light_sleep_time, median(y_light_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_light_sleep_time,
    CAST(coalesce(y_slow_wave_sleep_time, median(y_slow_wave_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_slow_wave_sleep_time,
    CAST(coalesce(y_rem_sleep_time, median(y_rem_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_rem_sleep_time,
    CAST(coalesce(y_sleep_cycle_count, median(y_sleep_cycle_count) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_cycle_count,
    CAST(coalesce(y_disturbance_count, median(y_disturbance_count) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_disturbance_count,
    CAST(coalesce(y_sleep_need, median(y_sleep_need) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_need,
    CAST(coalesce(y_sleep_need_from_debt, median(y_sleep_need_from_debt) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_need_from_debt,
    CAST(coalesce(y_sleep_need_from_strain, median(y_sleep_need_from_strain) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_need_from_strain,
    CAST(coalesce(y_respiratory_rate, median(y_respiratory_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_respiratory_rate,
    CAST(coalesce(y_sleep_performance_perc, median(y_sleep_performance_perc) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_performance_perc,
    CAST(coalesce(y_sleep_consistency_perc, median(y_sleep_consistency_perc) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_consistency_perc,
    CAST(coalesce(y_sleep_efficiency_perc, median(y_sleep_efficiency_perc) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_sleep_efficiency_perc,
    y_sleep_score,
    CAST(coalesce(y_avg_heart_rate, median(y_avg_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_avg_heart_rate,
    CAST(coalesce(y_max_heart_rate, median(y_max_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_max_heart_rate,
    CAST(coalesce(y_kilojoule, median(y_kilojoule) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_kilojoule,
    CAST(coalesce(y_strain, median(y_strain) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_strain,
    total_sleep_time,
    CAST(coalesce(y_total_sleep_time, median(y_total_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_total_sleep_time,
    CAST(coalesce(acute_chronic_strain, min(acute_chronic_strain) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS acute_chronic_strain,
    CAST(coalesce(w_strain, median(w_strain) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_strain,
    CAST(coalesce(w_rtotal_sleep_time, median(w_rtotal_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_rtotal_sleep_time,
    CAST(coalesce(w_sleep_start_time_sd, median(w_sleep_start_time_sd) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_sleep_start_time_sd,
    CAST(coalesce(w_slow_wave_sleep_time, median(w_slow_wave_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_slow_wave_sleep_time,
    CAST(coalesce(w_light_sleep_time, median(w_light_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_light_sleep_time,
    CAST(coalesce(w_rem_sleep_time, median(w_rem_sleep_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_rem_sleep_time,
    CAST(coalesce(w_recovery_score, median(w_recovery_score) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_recovery_score,
    CAST(coalesce(w_hrv_milli, median(w_hrv_milli) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_hrv_milli,
    CAST(coalesce(w_resting_heart_rate, median(w_resting_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS w_resting_heart_rate,
    CAST(coalesce(workout_strain, min(workout_strain) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS workout_strain,
    CAST(coalesce(workout_average_heart_rate, min(workout_average_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS workout_average_heart_rate,
    CAST(coalesce(workout_max_heart_rate, min(workout_max_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS workout_max_heart_rate,
    CAST(coalesce(workout_kilojoule, min(workout_kilojoule) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS workout_kilojoule,
    percent_recorded,
    CAST(coalesce(zone_one, min(zone_one) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS zone_one,
    CAST(coalesce(zone_two, min(zone_two) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS zone_two,
    CAST(coalesce(zone_thee, min(zone_thee) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS zone_thee,
    CAST(coalesce(zone_four, min(zone_four) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS zone_four,
    CAST(coalesce(zone_five, min(zone_five) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS zone_five,
    workout_start_time,
    workout_date,
    CAST(coalesce(y_workout_strain, min(y_workout_strain) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_workout_strain,
    CAST(coalesce(y_workout_average_heart_rate, min(y_workout_average_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_workout_average_heart_rate,
    CAST(coalesce(y_workout_max_heart_rate, min(y_workout_max_heart_rate) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_workout_max_heart_rate,
    CAST(coalesce(y_workout_kilojoule, min(y_workout_kilojoule) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_workout_kilojoule,
    CAST(coalesce(y_percent_recorded, median(y_percent_recorded) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_percent_recorded,
    CAST(coalesce(y_zone_one, min(y_zone_one) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_zone_one,
    CAST(coalesce(y_zone_two, min(y_zone_two) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_zone_two,
    CAST(coalesce(y_zone_thee, min(y_zone_thee) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_zone_thee,
    CAST(coalesce(y_zone_four, min(y_zone_four) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_zone_four,
    CAST(coalesce(y_zone_five, min(y_zone_five) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_zone_five,
    CAST(coalesce(y_workout_start_time, median(y_workout_start_time) OVER (PARTITION BY user_id, day_of_week)) AS DOUBLE) AS y_workout_start_time,
    y_tomorrow,
    CAST(acute_chronic_strain IS NULL AS INTEGER) AS na_acr,
    CAST(y_workout_strain IS NULL AS INTEGER) AS na_workout
FROM daily_features
